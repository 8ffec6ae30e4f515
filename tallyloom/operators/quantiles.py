"""Exact and approximate quantiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from tallyloom.functions.names import as_column, as_columns
from tallyloom.functions.statistics import total
from tallyloom.functions.values import any_of, finite, holds
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.profiling import aggregate_per_column
from tallyloom.sources.literals import create_literal_df
from tallyloom.workspace import materialize

# Histogram bins are log-scaled, so the entire range of doubles fits in fewer than 400,000 bins.
BINS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``value_count`` and the named, linearly interpolated quantiles of each group's finite values.

    Spark's ``percentile`` collects a group's distinct values in a single task. To avoid that, the first pass builds a
    histogram and the second counts individual values only in bins that contain a quantile position. Running totals
    over the range-partitioned counts then locate the value at each position.
    """
    if not all(0 <= probability <= 1 for probability in quantiles.values()):
        raise ValueError("quantiles lie from 0 to 1")
    values_df = df.select(
        *as_columns(keys), finite(value_col).cast("double").alias("_value")
    )
    running_counts_df = with_running_totals(
        _count_values_near_quantiles(values_df, keys, quantiles.values()),
        keys,
        ["_value"],
        ["_rows"],
    )

    def interpolate_quantile(probability: float) -> Column:
        position = _quantile_position(probability)
        lower, upper = (
            F.max(when(_contains_position(round_fn(position)), col("_value")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_exprs = {
        name: interpolate_quantile(probability)
        for name, probability in quantiles.items()
    }
    return summarize(
        running_counts_df, keys, {"value_count": total("_rows"), **quantile_exprs}
    )


def _quantile_position(probability: float) -> Column:
    return (col("_rows_total") - 1) * float(probability)


def _contains_position(position: Column) -> Column:
    return (col("_rows_before") <= position) & (
        position < col("_rows_before") + col("_rows")
    )


def _count_values_near_quantiles(
    values_df: DataFrame, keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Count ``_rows`` per ``_value`` in bins containing a quantile position. Other bins collapse to their minimum."""
    value, bin_key = col("_value"), [*keys, "_bin"]
    binned_df = values_df.withColumn(
        "_bin", floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    )
    bins_df = summarize(
        binned_df,
        bin_key,
        {"_rows": count(value), "_least": F.min(value), "_greatest": F.max(value)},
    )

    group_window = Window.partitionBy(as_columns(keys)).orderBy("_bin")
    cumulative_df = bins_df.withColumns(
        {
            "_rows_before": F.sum("_rows").over(group_window) - col("_rows"),
            "_rows_total": F.sum("_rows").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    contains_quantile = any_of(
        _contains_position(round_fn(_quantile_position(p)))
        for p in probabilities
        for round_fn in (floor, ceil)
    )
    needs_refinement = contains_quantile & holds(col("_least") < col("_greatest"))
    histogram_df = materialize(
        cumulative_df.withColumn("_is_open", needs_refinement), "histogram"
    )

    target_bins_df = histogram_df.filter("_is_open").select(as_columns(bin_key))
    candidates_df = lookup(
        binned_df, target_bins_df, bin_key, "left_semi", null_safe=True
    )
    collapsed_bins_df = histogram_df.filter("NOT _is_open").select(
        *as_columns(keys), col("_least").alias("_value"), "_rows"
    )
    return summarize(
        candidates_df, [*keys, "_value"], {"_rows": count("*")}
    ).unionByName(collapsed_bins_df)


def exact_column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return :func:`exact_quantiles` with one row per ``column_name``, even if the input is empty."""
    long_df = df.select(
        posexplode(array(*[as_column(name).cast("double") for name in columns])).alias(
            "_no", "cell"
        )
    )
    names_df = create_literal_df(
        df.sparkSession, enumerate(columns), "_no int, column_name string"
    )
    quantiles_df = exact_quantiles(long_df, ["_no"], "cell", quantiles)
    return (
        names_df.join(quantiles_df, "_no", "left")
        .drop("_no")
        .fillna({"value_count": 0})
    )


def estimated_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return approximate quantiles of the finite values, with one row per ``column_name``.

    Each result is an input value whose rank is off by at most ``relative_error`` times the number of finite values.
    Runs in a single pass and shuffles only one small sketch per task.
    """
    probabilities = [float(probability) for probability in quantiles.values()]

    def build_aggregates(name: str) -> dict[str, Column]:
        value = finite(name).cast("double")
        percentiles = percentile_approx(value, probabilities, round(1 / relative_error))
        return {
            "value_count": count(value),
            **{alias: percentiles[index] for index, alias in enumerate(quantiles)},
        }

    return aggregate_per_column(df, columns, build_aggregates)
