"""Column expressions for null handling, conditions, casts and value mapping."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    isnan,
    lit,
    transform,
    when,
)

from tallyloom.functions.names import ColumnLike, as_column, as_columns


def is_finite(number: ColumnLike) -> Column:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity. Null returns null."""
    return F.abs(as_column(number).cast("double")) < float("inf")


def finite(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def nan_to_null(number: ColumnLike) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return when(~isnan(as_column(number)), as_column(number))


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that ``~holds(condition)`` is true for null."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def in_key_range(
    keys: Sequence[ColumnLike],
    low: Sequence[Any] | None = None,
    high: Sequence[Any] | None = None,
) -> Column:
    """Check that a composite key has no nulls and lies between ``low`` and ``high``, inclusive.

    Either bound may be omitted or be a key prefix. The predicate uses per-column comparisons because, unlike struct
    comparisons, they are pushed down to the file scan.
    """
    columns = as_columns(keys)

    def build_bound_predicate(bound: Sequence[Any], compare) -> Column:
        predicate = lit(True)
        for column, value in reversed(list(zip(columns, bound))):
            predicate = compare(column, lit(value)) | (
                (column == lit(value)) & predicate
            )
        return predicate

    not_null = all_of(column.isNotNull() for column in columns)
    return (
        not_null
        & build_bound_predicate(low or (), operator.gt)
        & build_bound_predicate(high or (), operator.lt)
    )


def truncate_to_bigint(value: ColumnLike) -> Column:
    """Truncate a double or numeric string toward zero to a bigint. Return null if non-numeric or out of range."""
    number = as_column(value).try_cast("double")
    return when(number < 2.0**63, number.try_cast("bigint"))


def case_when(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching (condition, result) rule, or ``default`` if none match."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up the value in ``mapping``, falling back to ``default``. A ``None`` key matches null."""
    column = as_column(value)
    return case_when(
        ((column.eqNullSafe(key), result) for key, result in mapping.items()), default
    )


def replace_values(value: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving the rest unchanged."""
    return map_values(value, mapping, default=as_column(value))


def band(
    number: ColumnLike, upper_edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bin containing the number. Upper edges are inclusive and the last bin is unbounded."""
    if len(labels) != len(upper_edges) + 1 or list(upper_edges) != sorted(upper_edges):
        raise ValueError("bands need ascending edges and one more label than edges")
    column = nan_to_null(number)
    conditions = [column <= edge for edge in upper_edges] + [column.isNotNull()]
    return case_when(zip(conditions, labels))


def row_sum(columns: Iterable[ColumnLike]) -> Column:
    """Sum the columns within each row, treating nulls as 0."""
    return reduce(
        operator.add,
        (coalesce(column, lit(0)) for column in as_columns(columns)),
        lit(0),
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often ``func`` references it."""
    return transform(array(expr), func)[0]


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
