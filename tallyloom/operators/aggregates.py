"""Grouped statistics, frequencies and distinct counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    product,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallyloom.functions.names import ColumnLike, as_column, as_columns
from tallyloom.functions.statistics import deviation, total
from tallyloom.functions.values import all_of
from tallyloom.operators.columns import numeric_columns
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.ordering import sort_key
from tallyloom.workspace import materialize

STATISTICS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "mean": avg,
    "count": count,
    "min": F.min,
    "max": F.max,
    "stddev": deviation,
    "product": product,
}

# A theta sketch retains the 2**14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_SIZE_BITS = 14


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Null keys are included unless ``drop_null_keys`` is set."""
    if drop_null_keys:
        df = df.filter(all_of(key.isNotNull() for key in as_columns(keys)))
    return df.groupBy(as_columns(keys)).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def compute_group_statistics(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Compute ``row_count`` and each ``<statistic>_<column>`` per group. Defaults to all numeric non-key columns."""
    value_cols = columns or [name for name in numeric_columns(df) if name not in keys]
    aggregates = {
        f"{stat}_{name}": STATISTICS[stat](as_column(name))
        for name in value_cols
        for stat in statistics
    }
    return summarize(
        df, keys, {"row_count": count("*"), **aggregates}, drop_null_keys=drop_null_keys
    )


def count_table_rows(*tables: DataFrame) -> list[int]:
    """Count the rows of each table in a single query."""
    tagged_dfs = [
        table.select(lit(index).alias("table")) for index, table in enumerate(tables)
    ]
    counts = dict(
        reduce(DataFrame.union, tagged_dfs).groupBy("table").count().collect()
    )
    return [counts.get(index, 0) for index in range(len(tables))]


def value_counts(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Compute value frequencies, including nulls, for several columns of the same type in a single scan.

    Each ``column_name`` and ``column_value`` pair has a ``row_count``, a ``row_share`` of the non-null rows, an
    ``is_mode`` flag (ties produce multiple modes) and ``first_seen_no``, its rank by first appearance in ``order``.
    """
    unpivoted_df = df.unpivot(
        [as_column(order).alias("_order")],
        as_columns(columns),
        "column_name",
        "column_value",
    )
    counts_df = summarize(
        unpivoted_df,
        ["column_name", "column_value"],
        {"row_count": count("*"), "_first": F.min("_order")},
    )
    non_null_count = when(col("column_value").isNotNull(), col("row_count"))
    annotated_df = with_group_aggregates(
        materialize(counts_df, "value-counts"),
        ["column_name"],
        {"_known_rows": F.sum(non_null_count), "_most": F.max(non_null_count)},
        order=["_first", sort_key("column_value")],
        position="first_seen_no",
    )
    return annotated_df.select(
        "column_name",
        "column_value",
        "row_count",
        (non_null_count / col("_known_rows")).alias("row_share"),
        coalesce(non_null_count == col("_most"), lit(False)).alias("is_mode"),
        "first_seen_no",
    )


def estimate_distinct(df: DataFrame, key: str, value: ColumnLike) -> DataFrame:
    """Compute the exact ``row_count`` and an ``estimate`` of the distinct non-null values, per key and overall.

    The ``is_total`` row merges the per-key sketches, so the input is scanned once and no raw values are shuffled.
    The estimate is unaffected by row order or duplicates.
    """
    value_hash = when(as_column(value).isNotNull(), xxhash64(as_column(value)))
    sketch = theta_sketch_agg(value_hash, SKETCH_SIZE_BITS)
    sketches_df = summarize(df, [key], {"row_count": count("*"), "_sketch": sketch})
    return sketches_df.rollup(as_column(key)).agg(
        (grouping_id() > 0).alias("is_total"),
        total("row_count").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("_sketch", SKETCH_SIZE_BITS)).alias(
            "estimate"
        ),
    )
