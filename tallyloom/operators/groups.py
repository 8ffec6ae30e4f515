"""Window functions over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, struct

from tallyloom.functions.names import ColumnLike, as_column, as_columns
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.skew import find_hot_keys, fingerprint


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    *,
    order: Sequence[ColumnLike] = (),
    position: str = "position",
) -> DataFrame:
    """Add group ``aggregates`` to each row and, if ``order`` is given, its 1-based ``position`` within the group.

    Each aggregate must be a single aggregate function and may reference the position column. Null keys are grouped
    like any other value.

    Non-skewed groups use a window, with a single shuffle. A window would send all rows of a hot key to one task, so
    skewed groups are numbered across sorted range partitions, partially aggregated and joined to their results.
    """
    aggregates = dict(aggregates or {})
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _aggregate_across_partitions(
            df, keys, aggregates, order, position, few_groups=False
        )
    if not hot_keys:
        return _aggregate_with_windows(df, keys, aggregates, order, position)
    is_hot = fingerprint(keys).isin(hot_keys)
    non_skewed_df = _aggregate_with_windows(
        df.filter(~is_hot), keys, aggregates, order, position
    )
    return non_skewed_df.unionByName(
        _aggregate_across_partitions(
            df.filter(is_hot), keys, aggregates, order, position, few_groups=True
        )
    )


def _aggregate_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    order: Sequence[ColumnLike],
    position: str,
) -> DataFrame:
    window = Window.partitionBy(as_columns(keys))
    if order:
        df = df.withColumn(
            position,
            row_number().over(window.orderBy(as_columns(order))).cast("bigint"),
        )
    return df.select(
        "*",
        *[aggregate.over(window).alias(name) for name, aggregate in aggregates.items()],
    )


def _aggregate_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    order: Sequence[ColumnLike],
    position: str,
    *,
    few_groups: bool,
) -> DataFrame:
    def join_aggregates(input_df: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
        aggregated_df = input_df.groupBy(as_columns(keys)).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        return lookup(
            input_df,
            broadcast(aggregated_df) if few_groups else aggregated_df,
            keys,
            null_safe=True,
        )

    if order:
        indexed_df = join_aggregates(
            with_row_index(df, [*keys, *order], position),
            {"_group_start": F.min(as_column(position))},
        )
        df = indexed_df.withColumn(
            position, as_column(position) - col("_group_start") + 1
        ).drop("_group_start")
    return join_aggregates(df, aggregates) if aggregates else df


def with_global_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add whole-table aggregates to each row. They are computed once, as a scalar subquery."""
    global_aggregates = df.agg(
        struct(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    ).scalar()
    return df.withColumn("_overall", global_aggregates).select(
        *as_columns(df.columns), "_overall.*"
    )
