"""Summary statistics by ticker, period and measure."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    format_number,
    least,
    month,
    product,
    when,
    year,
)

from tallyloom.functions.statistics import argmax, correlation, percent_where
from tallyloom.functions.values import band
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.groups import with_global_aggregates
from tallyloom.operators.profiling import describe
from tallyloom.operators.quantiles import (
    estimated_column_quantiles,
    exact_column_quantiles,
)
from tallyloom.operators.reshape import melt, transpose
from tallyloom.operators.user_code import apply_per_group
from tallyloom.plans.prices.history import MEASURES, load_prices, read_price_files
from tallyloom.sources.datasets import load
from tallyloom.workspace import materialize

# Closing price bands: up to 50, up to 100, and above 100.
BAND_EDGES = (50, 100)
BAND_NAMES = ("Poor", "Satisfactory", "Excellent")


class PriceSummary(NamedTuple):
    """A summary with one row per measure, and its transpose with one row per statistic."""

    by_measure: DataFrame
    by_statistic: DataFrame


def report_shares(
    spark: SparkSession,
    csv_path: str,
    close_threshold: int = 60,
    high_threshold: int = 80,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Summarize price files by ticker: peak date, mean close, volume range, threshold counts and correlation."""
    return summarize(
        read_price_files(spark, csv_path, multiline),
        ["ticker"],
        {
            "day_count": count("*"),
            "peak_date": argmax("trade_date", "high_price"),
            "mean_close": avg("close_price"),
            "min_volume": F.min("volume"),
            "max_volume": F.max("volume"),
            f"days_close_below_{close_threshold}": count_if(
                col("close_price") < close_threshold
            ),
            f"percent_high_above_{high_threshold}": percent_where(
                col("high_price") > high_threshold
            ),
            "high_volume_corr": correlation("high_price", "volume"),
        },
    )


def describe_prices(prices: DataFrame) -> PriceSummary:
    """Compute count, mean, standard deviation and range per measure, plus a display-formatted mean and maximum."""
    summary = describe(prices, MEASURES)
    display_columns = {
        "mean_text": format_number("mean_value", 2),
        "max_text": format_number("max_value", 2),
    }
    return PriceSummary(
        summary.withColumns(display_columns),
        transpose(summary, "column_name", MEASURES, "statistic"),
    )


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range of every price column."""
    return describe_prices(load_prices(spark, data_dir)).by_measure


def price_describe_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range as rows, with one column per price measure."""
    return describe_prices(load_prices(spark, data_dir)).by_statistic


def price_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's highest price, mean close and compounded daily change, by year and by month of year."""
    periods = {"year": year("trade_date"), "month": month("trade_date")}
    prices = load_prices(spark, data_dir)
    unpivoted = melt(
        prices.withColumns(periods),
        prices.columns,
        list(periods),
        "period_kind",
        "period_no",
    )
    open_price = col("open_price")
    close_price = col("close_price")
    return summarize(
        unpivoted,
        ["ticker", "period_kind", "period_no"],
        {
            "day_count": count("*"),
            "max_high": F.max("high_price"),
            "mean_close": avg(close_price),
            "growth": product(
                when((open_price > 0) & (close_price > 0), close_price / open_price)
            ),
        },
    )


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trading days per price band, and above or below the mean close across all tickers."""
    close_price = col("close_price")
    closes = (
        load_prices(spark, data_dir).select(close_price).where(close_price.isNotNull())
    )
    schemes: dict[str, Column] = {
        "band": band(close_price, BAND_EDGES, BAND_NAMES),
        "mean": when(close_price >= col("mean_close"), "Above Average").otherwise(
            "Below Average"
        ),
    }
    # Cap the mean at the maximum: floating-point error can push the mean of identical closes above all of them.
    global_aggregates = {
        "mean_close": least(avg(close_price), F.max(close_price)),
        "all_days": count("*"),
    }
    labelled = with_global_aggregates(closes, global_aggregates).withColumns(schemes)
    unpivoted = melt(labelled, ["all_days"], list(schemes), "scheme", "class_name")
    aggregates = {"day_count": count("*"), "day_share": count("*") / F.max("all_days")}
    return summarize(unpivoted, ["scheme", "class_name"], aggregates)


def exact_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, interpolated five-number summary of every price column."""
    quantiles = {
        "min_value": 0,
        "q25": 0.25,
        "median_value": 0.5,
        "q75": 0.75,
        "max_value": 1,
    }
    measures = materialize(
        load_prices(spark, data_dir).select(MEASURES), "price-measures"
    )
    return exact_column_quantiles(measures, MEASURES, quantiles)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every raw price column, including duplicates, with at most 0.1% rank error."""
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    return estimated_column_quantiles(
        load(spark, data_dir, "daily_prices"), MEASURES, quartiles
    )


def user_function_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top two days by volume and their share of its total, using a grouped pandas function."""

    def get_top_volume_days(pdf: pd.DataFrame) -> pd.DataFrame:
        has_volume = pdf["volume"].notna().to_numpy()
        dates = pdf["trade_date"].to_numpy()[has_volume]
        volumes = pdf["volume"].array[has_volume].to_numpy("int64")
        top_indices = np.lexsort((dates, -volumes))[:2]
        total_volume = volumes.sum(dtype=float)
        return pd.DataFrame(
            {
                "ticker": pdf["ticker"].iloc[0],
                "place": range(1, len(top_indices) + 1),
                "trade_date": dates[top_indices],
                "volume": volumes[top_indices],
                "volume_share": (
                    volumes[top_indices] / total_volume if total_volume else None
                ),
            }
        )

    volumes = load_prices(spark, data_dir).select("ticker", "trade_date", "volume")
    schema = (
        "ticker string, place int, trade_date date, volume bigint, volume_share double"
    )
    # Each ticker has one row per day, so group size is bounded by the number of trading days.
    return apply_per_group(volumes, ["ticker"], get_top_volume_days, schema)
