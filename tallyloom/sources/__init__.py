"""Readers and writers for files, stored tables, databases and paginated APIs."""
