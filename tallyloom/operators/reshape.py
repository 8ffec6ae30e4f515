"""Union, pivot, unpivot and transpose operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tallyloom.functions.names import as_column, as_columns, require_distinct_names
from tallyloom.functions.statistics import total
from tallyloom.functions.values import all_of, any_of, row_sum
from tallyloom.operators.aggregates import STATISTICS, summarize

PIVOT_WIDTH_SETTING = "spark.sql.pivotMaxValues"
LEVEL_SEPARATOR = "__"

PivotLevels = Mapping[str, Sequence[Any] | None]
"""Maps each pivot column to its pivot values, or to ``None`` to infer them from the data."""


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each table's name in ``source_col``. Missing columns become null."""
    tagged_dfs = [
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    name: str = "variable",
    value: str = "value",
    *,
    drop_nulls: bool = False,
) -> DataFrame:
    """Unpivot to one row per input row and column. ``columns`` defaults to all columns not in ``keys``."""
    value_cols = columns or [column for column in df.columns if column not in keys]
    long_df = df.unpivot(as_columns(keys), as_columns(value_cols), name, value)
    return long_df.filter(as_column(value).isNotNull()) if drop_nulls else long_df


def _get_pivot_values(df: DataFrame, column: str) -> list[Any]:
    distinct_df = (
        df.select(as_column(column)).filter(as_column(column).isNotNull()).distinct()
    )
    max_values = int(df.sparkSession.conf.get(PIVOT_WIDTH_SETTING))
    values = [
        row[0]
        for row in distinct_df.orderBy(as_column(column))
        .limit(max_values + 1)
        .collect()
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{column} has more values than {PIVOT_WIDTH_SETTING}; raise it or list the wanted ones"
        )
    return values


def _build_pivot_conditions(
    df: DataFrame, keys: Sequence[str], levels: PivotLevels
) -> dict[str, Column]:
    """Map each output column name to the condition that selects its rows."""
    pivot_values = [
        _get_pivot_values(df, column) if values is None else values
        for column, values in levels.items()
    ]
    combinations = list(product(*pivot_values))
    names = [
        LEVEL_SEPARATOR.join(map(str, combination)) for combination in combinations
    ]
    require_distinct_names([*keys, *names])
    conditions = [
        all_of(
            as_column(column) == pivot_value
            for column, pivot_value in zip(levels, combination)
        )
        for combination in combinations
    ]
    return dict(zip(names, conditions))


def pivot(
    df: DataFrame, keys: Sequence[str], levels: PivotLevels, value: str
) -> DataFrame:
    """Pivot without aggregating. Duplicate rows are allowed, but conflicting values in a cell fail the job."""
    conditions = _build_pivot_conditions(df, keys, levels)

    def get_unique_value(name: str, condition: Column) -> Column:
        cell = when(condition, as_column(value))
        has_conflict = (F.min(cell) != F.max(cell)) | count(cell).between(
            1, count_if(condition) - 1
        )
        error_message = concat(
            lit(f"different values fall into {name} of "),
            to_json(struct(*as_columns(keys))),
        )
        return when(has_conflict, raise_error(error_message)).otherwise(F.max(cell))

    aggregates = {
        name: get_unique_value(name, condition)
        for name, condition in conditions.items()
    }
    return summarize(df.filter(any_of(conditions.values())), keys, aggregates)


def unstack(df: DataFrame, levels: PivotLevels, value: str) -> DataFrame:
    """Pivot on ``levels``, using all other columns except ``value`` as the grouping key."""
    return pivot(
        df,
        [name for name in df.columns if name != value and name not in levels],
        levels,
        value,
    )


def pivot_table(
    df: DataFrame,
    keys: Sequence[str],
    levels: PivotLevels,
    value: str,
    statistics: Sequence[str] = ("mean",),
) -> DataFrame:
    """Aggregate to one row per key and ``statistic``, with one double column per level combination, in one shuffle.

    Rows with a null key or value are dropped. Cells with no input rows are null, even for ``count``.
    """
    conditions = _build_pivot_conditions(df, [*keys, "statistic"], levels)
    filtered_df = df.filter(as_column(value).isNotNull() & any_of(conditions.values()))
    wide_df = filtered_df.select(
        *as_columns(keys),
        *[
            when(condition, as_column(value)).alias(n)
            for n, condition in conditions.items()
        ],
    )

    def build_statistic_struct(statistic: str) -> Column:
        aggregates = [
            when(count(cell) > 0, STATISTICS[statistic](cell)).cast("double")
            for cell in as_columns(conditions)
        ]
        return struct(
            lit(statistic).alias("statistic"),
            *[expr.alias(name) for expr, name in zip(aggregates, conditions)],
        )

    aggregated_df = summarize(
        wide_df,
        keys,
        {"_rows": array(*map(build_statistic_struct, statistics))},
        drop_null_keys=True,
    )
    return aggregated_df.select(*as_columns(keys), inline("_rows"))


def with_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    *,
    also_summed: Sequence[str] = (),
    row_label: str = "row",
) -> DataFrame:
    """Append a totals row for ``value_cols`` and ``also_summed``, and add a ``row_total`` across ``value_cols``.

    ``row_kind`` distinguishes the ``total`` row from the detail rows. Nulls are ignored, and an empty sum is 0.
    """
    totals_df = summarize(
        df, [], {name: total(name) for name in (*also_summed, *value_cols)}
    )
    return union_tables({row_label: df, "total": totals_df}, "row_kind").withColumn(
        "row_total", row_sum(value_cols)
    )


def transpose(
    df: DataFrame,
    header_col: str,
    labels: Sequence[Any] | None = None,
    name: str = "variable",
) -> DataFrame:
    """Transpose a summary table: the values of ``header_col`` become columns, and the other columns become rows."""
    return pivot(
        melt(df, [header_col], name=name, value="_value"),
        [name],
        {header_col: labels},
        "_value",
    )
