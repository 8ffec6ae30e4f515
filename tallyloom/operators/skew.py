"""Hot key detection and repartitioning for skewed workloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyloom.functions.names import ColumnLike, as_columns

HOT_KEY_ROWS_SETTING = "spark.tallyloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_LISTED_HOT_KEYS = 1000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks. This threshold does not affect results."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fingerprint(keys: Sequence[ColumnLike]) -> Column:
    """Return a 64-bit hash of the key columns. Collisions only affect how rows are distributed."""
    return xxhash64(*as_columns(keys))


def find_hot_keys(df: DataFrame, keys: Sequence[ColumnLike]) -> list[int] | None:
    """Return the fingerprints of all hot keys, or ``None`` if there are too many. Only the key columns are read."""
    key_counts_df = df.groupBy(fingerprint(keys).alias("fingerprint")).count()
    hot_keys_df = key_counts_df.filter(col("count") > hot_key_rows(df.sparkSession))
    rows = hot_keys_df.orderBy("fingerprint").limit(MAX_LISTED_HOT_KEYS + 1).collect()
    return (
        [row.fingerprint for row in rows] if len(rows) <= MAX_LISTED_HOT_KEYS else None
    )


def repartition_for_compute(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive relative to its input size.

    Adaptive query execution sizes partitions by input bytes and would otherwise coalesce these rows into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *as_columns(keys)
    )
