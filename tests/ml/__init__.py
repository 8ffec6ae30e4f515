"""Tests for tallyloom.ml."""
