"""Flagging and dropping duplicate rows. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, rank, row_number

from tallyloom.functions.names import ColumnLike, as_column, as_columns
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.operators.skew import find_hot_keys, fingerprint

# Maps each ``keep`` option to the flag column that marks the rows to drop.
DROP_FLAG_BY_KEEP = {
    "first": "repeats_earlier",
    "last": "repeats_later",
    "none": "is_repeated",
}
# Counting per bucket shuffles less than counting per key. With this many buckets, only a hot key makes a bucket hot.
BUCKETS_PER_PARTITION = 64


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[ColumnLike], compare_first: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns. ``keys`` are derived from the row and used only for partitioning.

    ``distinct`` hash-partitions on all columns. Partitioning by key colocates each key's rows, so the shuffle
    compresses much better when they are similar. Hot keys are detected first from the key columns and fall back to
    ``distinct``. To speed up the sort, list in ``compare_first`` the columns that best distinguish rows within a key.
    """
    num_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_key = [pmod(fingerprint(keys), num_buckets)]
    hot_buckets = find_hot_keys(df, bucket_key)
    if hot_buckets is None:
        return df.distinct()
    is_hot = fingerprint(bucket_key).isin(hot_buckets)
    partitioned_df = df.filter(~is_hot).repartition(*as_columns(keys))
    # Duplicates share a rank, which equals the row number only for the first of them.
    # One sort uses less memory here than the two hash tables that distinct builds.
    order = [
        *compare_first,
        *(name for name in df.columns if name not in compare_first),
    ]
    window = Window.partitionBy(as_columns(keys)).orderBy(as_columns(order))
    ranked_df = partitioned_df.withColumn(
        "_is_first", rank().over(window) == row_number().over(window)
    )
    return (
        ranked_df.filter("_is_first")
        .drop("_is_first")
        .union(df.filter(is_hot).distinct())
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add the group size as ``copies``, plus the ``repeats_earlier``, ``repeats_later`` and ``is_repeated`` flags.

    ``order`` must be a unique, non-null column. Only each group's count, minimum and maximum are needed, so no
    sort by ``order`` is required.
    """
    order_col = as_column(order)
    annotated_df = with_group_aggregates(
        df,
        keys,
        {"copies": count("*"), "_first": F.min(order_col), "_last": F.max(order_col)},
    )
    flags = {
        "repeats_earlier": order_col > col("_first"),
        "repeats_later": order_col < col("_last"),
        "is_repeated": col("copies") > 1,
    }
    return annotated_df.withColumns(flags).drop("_first", "_last")


def drop_flagged_duplicates(flagged_df: DataFrame, keep: str) -> DataFrame:
    """Deduplicate the output of :func:`flag_duplicates` and drop the columns it added.

    ``keep`` selects which duplicate to retain: ``first``, ``last`` or ``none``.
    """
    return flagged_df.filter(~col(DROP_FLAG_BY_KEEP[keep])).drop(
        "copies", *DROP_FLAG_BY_KEEP.values()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key by ``order``. Each task deduplicates locally before the shuffle."""
    return top_k_per_group(df, keys, order, 1, "_place").drop("_place")


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``ValueError`` if there are duplicate keys. ``description`` identifies the table in the error message."""
    counts_df = df.groupBy(as_columns(keys)).agg(count("*").alias("_rows"))
    examples = counts_df.filter(col("_rows") > 1).drop("_rows").take(3)
    if examples:
        raise ValueError(
            f"{description} holds keys more than once, such as {[tuple(row) for row in examples]}"
        )
