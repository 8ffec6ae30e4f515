"""Filtering and reshaping of daily price records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, try_divide, weekday, year

from tallyloom.functions import schedules
from tallyloom.functions.dates import is_anniversary, week_start
from tallyloom.functions.values import array_literal, finite, holds, in_key_range
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.columns import insert_column, mask, select_span
from tallyloom.operators.missing import non_finite_as_null
from tallyloom.operators.reshape import melt, pivot
from tallyloom.operators.rows import take_slices
from tallyloom.operators.skew import fingerprint, repartition_for_compute
from tallyloom.plans.prices.history import (
    OHLC_COLUMNS,
    PRICE_KEY,
    clean_prices,
    load_prices,
)
from tallyloom.sources.datasets import load

ANNIVERSARY = date(1991, 4, 12)
SPRING_DATE_RANGE = (date(2024, 3, 1), date(2024, 5, 31))


def screen_days(
    raw_prices: DataFrame, condition: str, support: int = 200, view: str = "prices"
) -> DataFrame:
    """Filter prices by a SQL ``condition`` and add daily price movement metrics.

    The condition may query the cleaned prices as ``view``. Duplicate rows are exact copies, so deduplication runs
    after the filter and only the matching rows are shuffled.
    """
    clean_prices(raw_prices).createOrReplaceTempView(view)
    open_price = col("open_price")
    close_price = col("close_price")
    filtered = (
        non_finite_as_null(raw_prices)
        .alias(view)
        .filter(condition)
        .dropDuplicates(PRICE_KEY)
    )
    return filtered.select(
        *PRICE_KEY,
        close_price,
        try_divide("high_price", "volume").alias("hv_ratio"),
        (close_price - open_price).alias("day_change"),
        holds((close_price < support) & (open_price > support)).alias(
            f"fell_through_{support}"
        ),
    )


def filter_anniversaries(prices: DataFrame, origin: date) -> DataFrame:
    """Return the trading days that fall on ``origin`` or one of its anniversaries."""
    years_since = (year("trade_date") - origin.year).alias("years_since")
    anniversaries = prices.filter(is_anniversary("trade_date", lit(origin)))
    return anniversaries.select(*PRICE_KEY, years_since, "close_price", "volume")


def price_day_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that closed below 500, with the ratio of high price to volume and the daily change."""
    return screen_days(load(spark, data_dir, "daily_prices"), "close_price < 500")


def anniversary_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices on every 12 April since 1991."""
    return filter_anniversaries(load_prices(spark, data_dir), ANNIVERSARY)


def price_row_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head, tail and other positional slices of the price history, ordered by date and ticker."""
    slices = {
        "head": slice(5),
        "tail": slice(-5, None),
        "picked": [100, 200, 300],
        "range": slice(700, 5000),
        "from_end": slice(-10, -5),
    }
    price_keys = load_prices(spark, data_dir).select(PRICE_KEY)
    return take_slices(price_keys, ["trade_date", "ticker"], slices).select(
        "slice_name", "row_position", *PRICE_KEY
    )


def price_range_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily range, high, low and close for spring 2024. The range is null on down days."""
    prices = load_prices(spark, data_dir).filter(
        in_key_range(["trade_date"], [SPRING_DATE_RANGE[0]], [SPRING_DATE_RANGE[1]])
    )
    with_range = insert_column(
        prices, len(PRICE_KEY), "day_range", col("high_price") - col("low_price")
    )
    masked = mask(with_range, col("close_price") >= col("open_price"), ["day_range"])
    return select_span(masked, last="close_price").drop("open_price")


def price_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the OHLC columns into four rows per ticker and date."""
    return melt(
        load_prices(spark, data_dir), PRICE_KEY, OHLC_COLUMNS, "measure_name", "price"
    )


def price_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot closing prices by weekday into one row per ticker and week. The pivot also collapses duplicate rows."""
    closes = load(spark, data_dir, "daily_prices").select(
        "ticker",
        week_start("trade_date").alias("week_start"),
        array_literal(schedules.WEEKDAYS, "string")[weekday("trade_date")].alias(
            "weekday"
        ),
        finite("close_price").alias("close_price"),
    )
    return pivot(
        closes,
        ["ticker", "week_start"],
        {"weekday": schedules.WEEKDAYS[:5]},
        "close_price",
    )


def ticker_date_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate fixed-step, anchored and fixed-length date schedules per ticker, flagging dates that have a price."""
    price_keys = load_prices(spark, data_dir).select(PRICE_KEY)
    listings = summarize(
        price_keys,
        ["ticker"],
        {"first_day": F.min("trade_date"), "last_day": F.max("trade_date")},
    )
    bounds = ("first_day", "last_day")
    date_ranges = {
        "every_2_days": schedules.date_range(*bounds, days=2),
        "business": schedules.business_days().between(*bounds),
        "sunday": schedules.weekly_cadence("sunday").between(*bounds),
        "friday": schedules.weekly_cadence("friday").between(*bounds),
        "month_start": schedules.period_starts("month").between(*bounds),
        "month_end": schedules.period_ends("month").between(*bounds),
        "year_end": schedules.period_ends("year").between(*bounds),
        "next_180_business": schedules.business_days().first(180, "first_day"),
        "last_75_fridays": schedules.weekly_cadence("friday").last(75, "last_day"),
    }
    # Repartition by a hash: using the ticker itself would match the aggregation's shuffle, so Spark would skip it.
    with_schedules = repartition_for_compute(
        listings, fingerprint(["ticker"])
    ).withColumns(date_ranges)
    unpivoted = melt(
        with_schedules, ["ticker"], list(date_ranges), "schedule_name", "dates"
    )
    exploded = unpivoted.select(
        "ticker", "schedule_name", posexplode("dates").alias("index", "trade_date")
    )
    return exploded.join(
        price_keys.withColumn("has_row", lit(True)), PRICE_KEY, "left"
    ).select(
        "ticker",
        "schedule_name",
        col("trade_date").alias("schedule_date"),
        (col("index") + 1).alias("step_no"),
        col("has_row").isNotNull().alias("has_row"),
    )
