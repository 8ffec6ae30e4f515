"""Detecting, dropping and filling missing values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, lit

from tallyloom.functions.names import as_column, as_columns
from tallyloom.functions.values import all_of, finite, is_finite, nan_to_null, row_sum
from tallyloom.operators.groups import with_global_aggregates


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def _map_floating(df: DataFrame, convert: Callable[[str], Column]) -> DataFrame:
    float_cols = _floating_columns(df)
    return (
        df.withColumns({name: convert(name) for name in float_cols})
        if float_cols
        else df
    )


def nans_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. Spark would otherwise sort NaN above every number."""
    return _map_floating(df, nan_to_null)


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns."""
    return _map_floating(df, finite)


def present_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the per-row count of ``columns`` that are neither null nor NaN."""
    float_cols = _floating_columns(df)
    values = [
        nan_to_null(name) if name in float_cols else as_column(name) for name in columns
    ]
    return row_sum(value.isNotNull().cast("int") for value in values)


def has_enough_non_nulls(
    df: DataFrame, columns: Sequence[str], how: str = "any", at_least: int | None = None
) -> Column:
    """Return a predicate that is false when ``any`` or ``all`` of ``columns`` are null or NaN, depending on ``how``.

    ``at_least`` overrides ``how`` with a minimum number of non-missing values.
    """
    min_non_nulls = (
        {"any": len(columns), "all": 1}[how] if at_least is None else at_least
    )
    return present_count(df, columns) >= min_non_nulls


def drop_missing(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    how: str = "any",
    at_least: int | None = None,
) -> DataFrame:
    """Drop the rows that fail :func:`has_enough_non_nulls`, checking all columns by default."""
    return df.filter(has_enough_non_nulls(df, columns or df.columns, how, at_least))


def filter_complete_rows(
    df: DataFrame, numeric_cols: Sequence[str], other_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows where all ``numeric_cols`` are finite and all ``other_cols`` are non-null."""
    not_null_conditions = [
        column.isNotNull() for column in as_columns([*numeric_cols, *other_cols])
    ]
    return df.filter(all_of([*not_null_conditions, *map(is_finite, numeric_cols)]))


def fill_missing(
    df: DataFrame,
    constants: Mapping[str, Any] | None = None,
    mean_cols: Sequence[str] = (),
    counter: str | None = None,
) -> DataFrame:
    """Fill nulls with a per-column constant or the column mean.

    ``counter`` names an output column with the number of values filled in each row. Mean-imputed columns become
    doubles, so the mean is not truncated to an integer.
    """
    fill_values = {name: lit(value) for name, value in (constants or {}).items()}
    mean_exprs = {
        f"_mean_{index}": avg(as_column(name)) for index, name in enumerate(mean_cols)
    }
    if mean_exprs:
        df = with_global_aggregates(df, mean_exprs)
        fill_values.update(zip(mean_cols, as_columns(mean_exprs)))
    fill_exprs = {
        name: coalesce(as_column(name), fill_value)
        for name, fill_value in fill_values.items()
    }
    if counter:
        filled_flags = [
            as_column(name).isNull() & fill_value.isNotNull()
            for name, fill_value in fill_values.items()
        ]
        fill_exprs[counter] = row_sum(flag.cast("int") for flag in filled_flags)
    return (
        df.withColumns(fill_exprs).drop(*mean_exprs)
        if mean_exprs
        else df.withColumns(fill_exprs)
    )
