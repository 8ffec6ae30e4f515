"""The shop's trading calendar table, and order aggregates by trading day and month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    timestamp_micros,
)

from tallyloom.functions.dates import utc_date
from tallyloom.functions.statistics import total
from tallyloom.functions.values import finite
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.trading_calendar import (
    CALENDAR_SCHEMA,
    MONTH_RULES_SCHEMA,
    TradingYear,
    month_rules,
    require_contiguous,
    build_trading_calendar,
)
from tallyloom.plans.shop.orders import load_orders
from tallyloom.sources.tables import StoredTable

TRADING_YEARS = (
    TradingYear("2025 - 26", date(2025, 1, 26), date(2026, 1, 31)),
    TradingYear("2026 - 27", date(2026, 2, 1), date(2027, 2, 6)),
)


def create_calendar(
    calendar: StoredTable, label: str, start: date, end: date
) -> DataFrame:
    """Create or replace the calendar with one trading year, and return it."""
    calendar_days = build_trading_calendar(
        calendar.spark, [TradingYear(label, start, end)]
    )
    require_contiguous(calendar_days)
    return calendar.replace(calendar_days)


def add_trading_year(
    calendar: StoredTable, rules: StoredTable, label: str, start: date, end: date
) -> DataFrame:
    """Append a trading year and return the full calendar. Existing years are never rewritten.

    The year is built from its rows in the ``rules`` table; if it has none, the standard 4-5-4 rules are stored for it.
    Adding an existing year leaves the calendar unchanged. A year that overlaps another or reuses its label raises
    ``ValueError``.
    """
    spark = calendar.spark
    year = TradingYear(label, start, end)
    year_rows = (
        calendar.read()
        .select("year_label", "year_start", "year_end")
        .distinct()
        .collect()
    )
    existing_years = [TradingYear(*row) for row in year_rows]
    for existing in existing_years:
        if existing != year and (
            existing.label == label or (existing.start <= end and start <= existing.end)
        ):
            raise ValueError(f"{year} clashes with the stored {existing}")

    if not rules.exists() or rules.read().filter(col("year_label") == label).isEmpty():
        rules.append(month_rules(spark, [year]))
    if year not in existing_years:
        calendar_days = build_trading_calendar(spark, [year], rules.read())
        require_contiguous(calendar_days)
        calendar.append(calendar_days)
    return calendar.read()


def _with_calendar_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "calendar_date", utc_date(timestamp_micros("transaction_timestamp"))
    )


def with_order_counts(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each day's ``order_count`` to the calendar. ``orders`` must already be deduplicated."""
    daily_counts = summarize(
        _with_calendar_date(orders), ["calendar_date"], {"order_count": count("*")}
    )
    return calendar.join(daily_counts, "calendar_date", "left").fillna(
        {"order_count": 0}
    )


def monthly_revenue(orders: DataFrame, years: Sequence[TradingYear]) -> DataFrame:
    """Aggregate order count, distinct buyers and revenue by trading month.

    ``orders`` must already be deduplicated. Orders outside ``years`` are assigned to month 0.
    """
    month_keys = ["year_and_month_sort", "year_label", "month_name"]
    # Safe to broadcast: the calendar has one row per day of the given years, regardless of order volume.
    calendar = broadcast(
        build_trading_calendar(orders.sparkSession, years).select(
            "calendar_date", *month_keys
        )
    )
    joined = (
        _with_calendar_date(orders)
        .join(calendar, "calendar_date", "left")
        .fillna({"year_and_month_sort": 0})
    )
    aggregates = {
        "order_count": count("*"),
        "buyers": count_distinct("email"),
        "revenue": total(finite("purchase_revenue_in_usd")),
    }
    return summarize(joined, month_keys, aggregates)


def revenue_by_trading_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, distinct buyers and revenue per 4-5-4 trading month."""
    return monthly_revenue(load_orders(spark, data_dir), TRADING_YEARS)


def trading_calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the calendar table for the first trading year and return it with daily order counts."""
    year = TRADING_YEARS[0]
    calendar = create_calendar(
        StoredTable.scratch(spark, "calendar"), year.label, year.start, year.end
    )
    return with_order_counts(calendar, load_orders(spark, data_dir))


def trading_calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the calendar table, append the second trading year and return the calendar with daily order counts."""
    first_year, second_year = TRADING_YEARS
    calendar = StoredTable.scratch(spark, "calendar", CALENDAR_SCHEMA)
    rules = StoredTable.scratch(spark, "month-rules", MONTH_RULES_SCHEMA)
    calendar.create(
        build_trading_calendar(
            spark, [first_year], rules.create(month_rules(spark, [first_year]))
        )
    )
    extended = add_trading_year(
        calendar, rules, second_year.label, second_year.start, second_year.end
    )
    return with_order_counts(extended, load_orders(spark, data_dir)).select(
        "calendar_date",
        "year_label",
        "week_number",
        "trading_month_number",
        "month_name",
        "month_start",
        "month_end",
        "day_of_trading_month",
        "year_and_season",
        "year_and_quarter",
        "year_and_month_sort",
        "order_count",
    )
