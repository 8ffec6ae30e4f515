"""Cleaning, filtering, profiling and maintenance of an agency's customer accounts."""
