"""Train/test splitting and class downsampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, struct

from tallyloom.functions.draws import DEFAULT_SEED, random_sort_keys, uniform
from tallyloom.functions.names import as_column
from tallyloom.functions.values import holds
from tallyloom.operators.ordering import with_row_index

HELD_OUT = "held_out"


def with_holdout_flag(
    df: DataFrame, key: str | Column, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag each row as ``held_out`` with probability ``share``. The flag depends only on the row's key and the seed."""
    return df.withColumn(HELD_OUT, uniform(key, seed, "holdout") < share)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return split_df.filter(~col(HELD_OUT))


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the holdout (test) set."""
    return split_df.filter(col(HELD_OUT))


def downsample(
    df: DataFrame, key: str, in_class: Column, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_kept``: true for an exact ``fraction`` of the class, rounded to the nearest row, and all other rows.

    Only the class's keys are sorted to find the sampling cutoff. The full rows are not shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the ratio lies from 0 to 1")
    sort_keys = random_sort_keys(key, seed, "downsample")
    ranked_df = with_row_index(
        df.filter(in_class).select(as_column(key)),
        sort_keys,
        "_draw",
        total="_class_size",
    )
    cutoff = ranked_df.filter(
        col("_draw") + 1 == bround(col("_class_size") * fraction)
    ).select(struct(sort_keys))
    return df.withColumn(
        "is_kept", ~holds(in_class) | holds(struct(sort_keys) <= cutoff.scalar())
    )
