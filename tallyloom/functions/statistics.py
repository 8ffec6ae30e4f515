"""Aggregate expressions that Spark lacks or that fail on degenerate groups. All support partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    covar_samp,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.names import ColumnLike, as_column


def total(number: ColumnLike) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(as_column(number)), lit(0))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def percent_where(condition: Column) -> Column:
    """Return the percentage of rows in the group that satisfy the condition."""
    return try_divide(100.0 * count_if(condition), count("*"))


def deviation(number: ColumnLike) -> Column:
    """Return the sample standard deviation.

    Constant groups return exactly 0, avoiding the floating-point error from merging partial aggregates.
    """
    column = as_column(number)
    return when(F.min(column) < F.max(column), stddev_samp(column)).when(
        count(column) > 1, 0.0
    )


def correlation(a: ColumnLike, b: ColumnLike) -> Column:
    """Return the Pearson correlation over rows where both values are non-null.

    The result is null if there are fewer than two such rows or either column is constant.
    """
    x = when(as_column(b).isNotNull(), as_column(a))
    y = when(as_column(a).isNotNull(), as_column(b))
    return try_divide(covar_samp(x, y), deviation(x) * deviation(y))


def first_non_null(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Return the first non-null value, ordered by ``order_by``."""
    return min_by(
        as_column(value), when(as_column(value).isNotNull(), as_column(order_by))
    )


def last_non_null(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Return the last non-null value, ordered by ``order_by``."""
    return max_by(
        as_column(value), when(as_column(value).isNotNull(), as_column(order_by))
    )


def argmax(key: ColumnLike, number: ColumnLike) -> Column:
    """Return the key of the row with the largest number, or null if all numbers are null.

    Ties are broken by the smallest key.
    """
    column = as_column(number)
    return F.min(
        when(
            column.isNotNull(),
            struct((-column).alias("depth"), as_column(key).alias("key")),
        )
    )["key"]
