"""Equi-joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyloom.functions.names import as_column, as_columns, require_distinct_names
from tallyloom.functions.values import all_of, array_literal
from tallyloom.operators.skew import (
    MAX_LISTED_HOT_KEYS,
    fingerprint,
    hot_key_rows,
    repartition_for_compute,
)

MAX_SALT_BUCKETS = 1024


def _require_join_keys(on: Sequence[str]) -> None:
    if not on:
        raise ValueError(
            "a join needs a key; without one every row would be paired with every other"
        )


def _key_aliases(on: Sequence[str]) -> dict[str, str]:
    """Return aliases that disambiguate the right side's join keys from the left side's."""
    _require_join_keys(on)
    return {key: f"_right_key_{index}" for index, key in enumerate(on)}


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Null keys do not match unless ``null_safe`` is set. Spark broadcasts the table if its measured size is small
    enough; otherwise adaptive query execution (AQE) splits the skewed partitions. AQE can only do so when both sides
    come directly from a shuffle, which is not the case for a table just grouped by the same keys. Joining with
    ``<=>`` forces that shuffle.
    """
    aliases = _key_aliases(on)
    if not null_safe:
        table = table.filter(all_of(key.isNotNull() for key in as_columns(on)))
    condition = [
        as_column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_nullable_key(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a left :func:`lookup` on a join key that is often null.

    Null keys never match but still skew the shuffle, so those rows are salted with their source partition id.
    Later filters are not pushed down through this join: apply them to ``df`` first.
    """
    _require_join_keys(on)
    salt = when(all_of(key.isNotNull() for key in as_columns(on)), -1).otherwise(
        spark_partition_id()
    )
    lookup_df = table.withColumn("_null_lane", salt).filter(col("_null_lane") < 0)
    return lookup(
        df.withColumn("_null_lane", salt), lookup_df, [*on, "_null_lane"]
    ).drop("_null_lane")


def semi_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup(
        df,
        other.select(as_columns(on)).distinct(),
        on,
        "left_semi",
        null_safe=null_safe,
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return lookup(
        df,
        other.select(as_columns(on)).distinct(),
        on,
        "left_anti",
        null_safe=null_safe,
    )


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``right`` or ``full`` join, suffixing overlapping non-key columns.

    Each key column appears once in the result. ``right_on`` gives the right side's key names if they differ.
    ``indicator`` names an output column containing ``left_only``, ``right_only`` or ``both``. Null keys match each
    other unless ``null_safe`` is disabled.
    """
    right = right.withColumnsRenamed(dict(zip(right_on or on, on, strict=True)))
    left, right = _suffix_overlapping_columns(left, right, on, suffixes)
    aliases = _key_aliases(on)
    key_pairs = [(as_column(key), col(alias)) for key, alias in aliases.items()]
    joined_df = left.withColumn("_in_left", lit(True)).join(
        right.withColumnsRenamed(aliases).withColumn("_in_right", lit(True)),
        [
            left_key.eqNullSafe(right_key) if null_safe else left_key == right_key
            for left_key, right_key in key_pairs
        ],
        how,
    )
    if how not in ("inner", "left"):
        joined_df = joined_df.withColumns(
            {key: coalesce(*pair) for key, pair in zip(on, key_pairs)}
        )
    if indicator:
        side = when(col("_in_right").isNull(), "left_only").when(
            col("_in_left").isNull(), "right_only"
        )
        joined_df = joined_df.withColumn(indicator, side.otherwise("both"))
    return joined_df.drop("_in_left", "_in_right", *aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a salted many-to-many inner join. Both sides need the same key types, and null keys never match.

    A few thousand rows per side for one key produce millions of output rows. AQE only sees input sizes, so it leaves
    them in a single task. To avoid this, each side of a hot key is split into salt buckets and replicated across the
    other side's buckets. Each match is then produced exactly once, by the task for its pair of salts.
    """
    _require_join_keys(on)
    if any(left.schema[key].dataType != right.schema[key].dataType for key in on):
        raise TypeError("both sides need the same key types")
    keys_not_null = all_of(key.isNotNull() for key in as_columns(on))
    left, right = _suffix_overlapping_columns(
        left.filter(keys_not_null), right.filter(keys_not_null), on, suffixes
    )
    salt_counts = _compute_salt_counts(left, right, on)
    if salt_counts is None:
        return left.join(right, list(on))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # Hash the partition id too, so identical rows from different partitions can get different salts.
        salt = pmod(
            xxhash64(*as_columns(df.columns), spark_partition_id()),
            salt_counts[salt_col],
        ).cast("int")
        replicated_df = df.withColumn(salt_col, salt).withColumn(
            other_salt_col, explode(sequence(lit(0), salt_counts[other_salt_col] - 1))
        )
        return repartition_for_compute(replicated_df, *on, *salt_counts)

    joined_df = salt_and_replicate(left, "_left_lane", "_right_lane").join(
        salt_and_replicate(right, "_right_lane", "_left_lane"), [*on, *salt_counts]
    )
    return joined_df.drop(*salt_counts)


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> dict[str, Column] | None:
    """Return expressions for each row's left and right salt bucket counts, or ``None`` if no key needs salting."""
    threshold = hot_key_rows(left.sparkSession)
    key_hash = fingerprint(on)
    tagged_df = left.select(key_hash.alias("key"), lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    counts_df = tagged_df.groupBy("key").agg(
        count_if("is_left").alias("_left_lane"),
        count_if(~col("is_left")).alias("_right_lane"),
    )
    match_count = col("_left_lane").cast("double") * col("_right_lane")
    # Any key beyond the limit accounts for less than 0.1% of all matches and is joined unsalted.
    hot_key_counts = (
        counts_df.filter(match_count > threshold)
        .orderBy(match_count.desc())
        .limit(MAX_LISTED_HOT_KEYS)
        .collect()
    )
    if not hot_key_counts:
        return None
    hot_keys = [row["key"] for row in hot_key_counts]
    key_position = array_position(array_literal(hot_keys, "bigint"), key_hash).cast(
        "int"
    )

    def build_salt_count(salt_col: str) -> Column:
        counts = [
            min(MAX_SALT_BUCKETS, math.ceil(row[salt_col] / math.sqrt(threshold)))
            for row in hot_key_counts
        ]
        return when(
            key_hash.isin(hot_keys),
            element_at(array_literal(counts, "int"), key_position),
        ).otherwise(1)

    return {
        salt_col: build_salt_count(salt_col)
        for salt_col in ("_left_lane", "_right_lane")
    }


def _suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    overlapping_cols = [
        name for name in left.columns if name in right.columns and name not in on
    ]
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    require_distinct_names(
        [*left.columns, *(name for name in right.columns if name not in on)]
    )
    return left, right


def range_join(
    df: DataFrame,
    ranges_df: DataFrame,
    on: Sequence[str],
    value_col: str,
    lower_col: str,
    upper_col: str,
) -> DataFrame:
    """Left join ``ranges_df`` by key where ``value_col`` is between ``lower_col`` and ``upper_col``, inclusive."""
    aliases = _key_aliases(on)
    key_conditions = [as_column(key) == col(alias) for key, alias in aliases.items()]
    in_range = as_column(value_col).between(as_column(lower_col), as_column(upper_col))
    return df.join(
        ranges_df.withColumnsRenamed(aliases), [*key_conditions, in_range], "left"
    ).drop(*aliases.values())
