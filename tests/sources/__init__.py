"""Tests for tallyloom.sources."""
