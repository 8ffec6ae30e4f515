"""Tests for tallyloom.plans."""
