"""Scalable row indexing, running totals, ranking and top-k.

An unpartitioned window moves the whole table into a single task. These operators range-partition the table instead.
Each partition is indexed or summed independently, then offset by the subtotals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyloom.functions.names import ColumnLike, as_column, as_columns
from tallyloom.functions.values import array_literal
from tallyloom.operators.joins import lookup, lookup_nullable_key, merge
from tallyloom.workspace import map_concurrently, materialize

# Largest k for which each task keeps its top k rows in memory and a single task merges the results.
MAX_MERGED_TOP_ROWS = 10_000
# Partitions are coalesced if the final merge would otherwise receive more rows than this.
MAX_ROWS_TO_MERGE = 10_000_000

_RANGE_ID_COLUMN = "_range"
_ROW_BITS = 33


def sort_key(
    column: ColumnLike, *, descending: bool = False, nulls_first: bool = False
) -> Column:
    """Return a sort expression. By default, nulls sort last in both directions."""
    key = as_column(column)
    if descending:
        return key.desc_nulls_first() if nulls_first else key.desc_nulls_last()
    return key.asc_nulls_first() if nulls_first else key.asc_nulls_last()


def _range_partition(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition ``df`` by ``order``, breaking ties by source partition ID to avoid skew from repeated values."""
    tagged_df = df.withColumn("_source_task", spark_partition_id())
    return tagged_df.repartitionByRange(*order, "_source_task").drop("_source_task")


def with_row_index(
    df: DataFrame, order: Sequence[ColumnLike], name: str, *, total: str | None = None
) -> DataFrame:
    """Add a 0-based row index by ``order`` and, if ``total`` is set, a row count column with that name.

    Tied rows get consecutive indexes. Range boundaries are sampled, so the sorted table is materialized to shared
    storage before its partitions are counted.
    """
    sort_cols = as_columns(order)
    # The low bits of this ID hold the 0-based row index within the partition.
    index_in_partition = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    sorted_df = _range_partition(df, sort_cols).sortWithinPartitions(*sort_cols)
    ranged_df = materialize(
        sorted_df.withColumns(
            {_RANGE_ID_COLUMN: spark_partition_id(), name: index_in_partition}
        ),
        "positions",
    )

    partition_sizes = dict(ranged_df.groupBy(_RANGE_ID_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    indexed_df = ranged_df.withColumn(
        name, as_column(name) + array_literal(offsets, "bigint")[col(_RANGE_ID_COLUMN)]
    ).drop(_RANGE_ID_COLUMN)
    return (
        indexed_df.withColumn(total, lit(offsets[-1]).cast("bigint"))
        if total
        else indexed_df
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` (sum of the group's preceding rows) and ``<weight>_total`` for each weight column.

    If ``keys`` is empty, the whole table is one group. A group may span any number of partitions.
    """
    group_keys = list(keys) or ["_whole_table"]
    partitioned_df = _range_partition(df, as_columns([*keys, *order]))
    ranged_df = materialize(
        partitioned_df.withColumns(
            {_RANGE_ID_COLUMN: spark_partition_id(), "_whole_table": lit(True)}
        ),
        "ranges",
    )

    def sum_preceding(weight: str, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(as_column(weight)).over(preceding_window), lit(0))

    group_window = Window.partitionBy(as_columns(group_keys))
    subtotals_df = ranged_df.groupBy(_RANGE_ID_COLUMN, *as_columns(group_keys)).agg(
        *[F.sum(as_column(w)).alias(w) for w in weights]
    )
    offsets_df = subtotals_df.select(
        _RANGE_ID_COLUMN,
        *as_columns(group_keys),
        *[
            sum_preceding(weight, group_window.orderBy(_RANGE_ID_COLUMN)).alias(
                f"{weight}_before"
            )
            for weight in weights
        ],
        *[
            F.sum(as_column(weight)).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ],
    )
    range_window = Window.partitionBy(
        _RANGE_ID_COLUMN, *as_columns(group_keys)
    ).orderBy(as_columns(order))
    running_total_cols = {
        f"{w}_before": as_column(f"{w}_before") + sum_preceding(w, range_window)
        for w in weights
    }
    joined_df = lookup(
        ranged_df, offsets_df, [_RANGE_ID_COLUMN, *group_keys], null_safe=True
    )
    # Each range was written as one file. Hash partitioning on the range ID would put several ranges in one task.
    repartitioned_df = joined_df.repartitionById(
        max(1, len(ranged_df.inputFiles())), _RANGE_ID_COLUMN
    )
    return repartitioned_df.withColumns(running_total_cols).drop(
        _RANGE_ID_COLUMN, "_whole_table"
    )


def with_average_ranks(
    df: DataFrame, value: str, ascending: str, descending: str
) -> DataFrame:
    """Add 1-based ascending and descending ranks. Ties get their average rank, and null values get a null rank.

    Only the distinct values are sorted.
    """
    counts_df = (
        df.filter(as_column(value).isNotNull())
        .groupBy(as_column(value))
        .agg(count("*").alias("_ties"))
    )
    rank = col("_ties_before") + (col("_ties") + 1) / 2
    ranks_df = with_running_totals(counts_df, [], [value], ["_ties"]).select(
        as_column(value),
        rank.alias(ascending),
        (col("_ties_total") + 1 - rank).alias(descending),
    )
    return lookup_nullable_key(df, ranks_df, [value])


def top_k(
    df: DataFrame, order: Sequence[ColumnLike], k: int, place: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based row number in the ``place`` column."""
    sort_cols = as_columns(order)
    if k <= MAX_MERGED_TOP_ROWS:
        num_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            MAX_ROWS_TO_MERGE // max(k, 1),
        )
        return (
            df.coalesce(num_partitions)
            .orderBy(sort_cols)
            .limit(k)
            .withColumn(place, F.row_number().over(Window.orderBy(sort_cols)))
        )
    top_df = with_row_index(df, sort_cols, place).filter(as_column(place) < k)
    return top_df.withColumn(
        place, (as_column(place) + 1).cast("int" if k < 2**31 else "bigint")
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based row number in the ``place`` column.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, so skewed groups cost no
    more than others. It only applies to small ``k``; above the threshold, rows are numbered across range partitions.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        group_cols = {
            f"_group_{index}": key for index, key in enumerate(as_columns(keys))
        }
        running_counts_df = with_running_totals(
            df.withColumns(group_cols | {"_rows": lit(1)}),
            list(group_cols),
            order,
            ["_rows"],
        )
        row_number = (col("_rows_before") + 1).cast("int" if k < 2**31 else "bigint")
        return running_counts_df.filter(col("_rows_before") < k).select(
            *as_columns(df.drop(place).columns), row_number.alias(place)
        )
    row_number = F.row_number().over(
        Window.partitionBy(as_columns(keys)).orderBy(as_columns(order))
    )
    return df.withColumn(place, row_number).filter(as_column(place) <= k)


def join_by_position(
    left: DataFrame,
    left_order: Sequence[ColumnLike],
    right: DataFrame,
    right_order: Sequence[ColumnLike],
    how: str = "full",
    name: str = "row_position",
) -> DataFrame:
    """Join two DataFrames on row position, with each side sorted by its own order."""
    sides = [(left, left_order), (right, right_order)]
    indexed_dfs = map_concurrently(
        left.sparkSession, lambda side: with_row_index(*side, name), sides
    )
    return merge(*indexed_dfs, [name], how, null_safe=False)
