"""Table operators: plain functions that take and return DataFrames.

DataFrames have no inherent row order, so order-dependent operators take their sort columns as ``order``.
"""
