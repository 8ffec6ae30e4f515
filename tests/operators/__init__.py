"""Tests for tallyloom.operators."""
