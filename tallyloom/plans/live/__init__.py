"""Streaming jobs that run on recorded feeds."""
