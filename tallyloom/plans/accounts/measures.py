"""Select numeric measures from a wide extract by position and unpivot them to long format."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.names import as_column
from tallyloom.functions.values import map_values, nan_to_null
from tallyloom.operators.columns import select_positions, sort_columns
from tallyloom.operators.reshape import melt
from tallyloom.sources.datasets import load

# Measure column positions in the account extract: age through site count, and session length through yearly spend.
MEASURE_POSITIONS = [*range(8, 13), *range(-8, -3)]


class MeasureTables(NamedTuple):
    """Measures in wide format (key first, then sorted by name) and long format (one row per non-missing value)."""

    wide: DataFrame
    long: DataFrame


def unpivot_measures(
    df: DataFrame, key: str, positions: Sequence[int]
) -> MeasureTables:
    """Unpivot the columns at ``positions`` (negative counts from the end). The long table omits null and NaN values."""
    wide_df = sort_columns(
        select_positions(df, [df.columns.index(key), *positions]), first=[key]
    )
    measure_cols = wide_df.columns[1:]
    numeric_df = wide_df.withColumns(
        {name: nan_to_null(as_column(name).cast("double")) for name in measure_cols}
    )
    long_df = melt(
        numeric_df,
        [key],
        measure_cols,
        "measure_name",
        "measure_value",
        drop_nulls=True,
    ).select(
        as_column(key),
        "measure_name",
        map_values(
            "measure_name", {name: df.columns.index(name) for name in measure_cols}
        ).alias("source_position"),
        map_values(
            "measure_name", {name: index for index, name in enumerate(measure_cols)}
        ).alias("sorted_position"),
        "measure_value",
    )
    return MeasureTables(wide_df, long_df)


def account_measures_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ten account measures to one row per account and non-missing measure."""
    return unpivot_measures(
        load(spark, data_dir, "agency_accounts"), "account_id", MEASURE_POSITIONS
    ).long
