"""Tallyloom: loading, cleaning, reporting, modelling and streaming jobs on PySpark."""

__version__ = "0.1.0"
