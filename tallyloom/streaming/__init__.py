"""Structured Streaming jobs.

Watermarks bound streaming state by dropping late data. These jobs are stateless and retain late data: each
micro-batch appends its rows or partial counts to a stored table exactly once, keyed by batch ID.
"""
