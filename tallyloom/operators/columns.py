"""Selecting, reordering, renaming and masking columns."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, when
from pyspark.sql.types import NumericType

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.names import as_column, as_columns, require_distinct_names


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_span(
    df: DataFrame, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Select the columns from ``first`` to ``last``, inclusive. Either bound may be omitted."""
    names = df.columns
    start = 0 if first is None else names.index(first)
    stop = len(names) if last is None else names.index(last) + 1
    return df.select(as_columns(names[start:stop]))


def select_positions(df: DataFrame, positions: slice | Iterable[int]) -> DataFrame:
    """Select columns by a slice or list of positions. Negative positions count from the end."""
    names = df.columns
    selected_cols = (
        names[positions]
        if isinstance(positions, slice)
        else [names[position] for position in positions]
    )
    return df.select(as_columns(selected_cols))


def sample_columns(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``size`` columns without replacement, or all columns if there are fewer."""
    names = sorted(df.columns)
    return df.select(
        as_columns(random.Random(seed).sample(names, min(size, len(names))))
    )


def sort_columns(
    df: DataFrame, *, descending: bool = False, first: Sequence[str] = ()
) -> DataFrame:
    """Move the ``first`` columns to the front and sort the rest by name."""
    return df.select(
        as_columns([*first, *sorted(df.drop(*first).columns, reverse=descending)])
    )


def insert_column(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Insert a column at ``position``. Raise an error if the name already exists."""
    require_distinct_names([*df.columns, name])
    columns = as_columns(df.columns)
    columns.insert(position, value.alias(name))
    return df.select(columns)


def rename_columns(
    df: DataFrame, mapper: Mapping[str, str] | Callable[[str], str]
) -> DataFrame:
    """Rename all columns at once, using a case-sensitive mapping or a function such as ``str.lower`` or ``snake_case``.

    Raise an error if the new names collide.
    """
    names = [
        mapper(name) if callable(mapper) else mapper.get(name, name)
        for name in df.columns
    ]
    require_distinct_names(names)
    return df.toDF(*names)


def mask(df: DataFrame, keep_where: Column, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null in rows that do not match ``keep_where``. No rows are dropped."""
    return df.withColumns({name: when(keep_where, as_column(name)) for name in columns})


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Spark inlines a column's expression into every filter that references it, which multiplies the cost of JSON
    parsing or regex matching. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))
