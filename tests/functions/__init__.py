"""Tests for tallyloom.functions."""
