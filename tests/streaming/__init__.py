"""Tests for tallyloom.streaming."""
