"""The 4-5-4 retail trading calendar: Sunday-to-Saturday weeks, in months of four, five and four weeks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    date_add,
    datediff,
    dayofweek,
    explode,
    floor,
    left,
    lit,
    sequence,
    when,
)

from tallyloom.functions import dates
from tallyloom.operators.joins import range_join
from tallyloom.sources.literals import create_literal_df

# The twelve trading months and the last week of each. In a 53-week year, the extra week belongs to January.
MONTH_NAMES = "February March April May June July August September October November December January".split()
MONTH_END_WEEKS = (4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48, 53)
MONTHS_NEVER_SHORTENED = ("June", "July")

MONTH_RULES_SCHEMA = """
    year_label string, trading_month_number int, month_name string, week_start_number int, week_end_number int,
    season_code string, half_code string, quarter_num int
"""
CALENDAR_SCHEMA = """
    calendar_date date, year_label string, year_and_season string, year_and_half string, year_and_quarter string,
    year_and_month string, year_and_month_sort int, year_and_week string, year_and_week_sort int, year_start date,
    year_end date, trading_month_number int, month_name string, month_start date, month_end date, week_start date,
    week_end date, week_number int, day_name string, day_of_week int, day_of_trading_month int
"""


@dataclass(frozen=True)
class TradingYear:
    """A trading year's label (e.g. ``2025 - 26``) and inclusive date range, set by the business rather than derived."""

    label: str
    start: date
    end: date

    def __post_init__(self) -> None:
        if not (len(self.label) >= 4 and self.label[:4].isdigit()):
            raise ValueError(
                f"the label {self.label!r} does not start with a four-digit year"
            )
        if self.end < self.start:
            raise ValueError(f"the year {self.label} ends before it starts")


def month_rules(
    spark: SparkSession,
    years: Sequence[TradingYear],
    end_weeks: Sequence[int] = MONTH_END_WEEKS,
) -> DataFrame:
    """Return one row per year and trading month, with its week range, name, season, half and quarter."""
    months = []
    for index, (name, last_week) in enumerate(zip(MONTH_NAMES, end_weeks, strict=True)):
        first_week = end_weeks[index - 1] + 1 if index else 1
        season, half = ("SS", "H1") if index < 6 else ("AW", "H2")
        months.append(
            (index + 1, name, first_week, last_week, season, half, index // 3 + 1)
        )
    return create_literal_df(
        spark,
        [(year.label, *month) for year in years for month in months],
        MONTH_RULES_SCHEMA,
    )


def build_trading_calendar(
    spark: SparkSession, years: Sequence[TradingYear], rules_df: DataFrame | None = None
) -> DataFrame:
    """Build the 21-column date dimension with one row per day. Weeks with no matching rule have null month columns."""
    day = col("calendar_date")
    year_start = col("year_start")
    year_end = col("year_end")
    years_df = create_literal_df(
        spark, map(astuple, years), "year_label string, year_start date, year_end date"
    )
    first_sunday = dates.week_start(year_start)
    days_df = years_df.withColumn(
        "calendar_date", explode(sequence(year_start, year_end))
    ).withColumn(
        "week_number", (floor(datediff(day, first_sunday) / 7) + 1).cast("int")
    )
    rules_df = month_rules(spark, years) if rules_df is None else rules_df
    joined_df = range_join(
        days_df,
        rules_df,
        ["year_label"],
        "week_number",
        "week_start_number",
        "week_end_number",
    )

    def build_period_label(*parts: Column) -> Column:
        return concat(
            "year_label", lit(" - "), *[part.cast("string") for part in parts]
        )

    def build_sort_key(period_col: str) -> Column:
        return left("year_label", lit(4)).cast("int") * 100 + col(period_col)

    month = col("month_name")
    month_abbr = when(month.isin(*MONTHS_NEVER_SHORTENED), month).otherwise(
        left(month, lit(3))
    )
    first_day = date_add(first_sunday, 7 * (col("week_start_number") - 1))
    last_day = date_add(first_sunday, 7 * col("week_end_number") - 1)
    month_start = when(first_day < year_start, year_start).otherwise(first_day)
    return joined_df.select(
        day,
        "year_label",
        build_period_label(col("season_code")).alias("year_and_season"),
        build_period_label(col("half_code")).alias("year_and_half"),
        build_period_label(lit("Q"), col("quarter_num")).alias("year_and_quarter"),
        build_period_label(month_abbr).alias("year_and_month"),
        build_sort_key("trading_month_number").alias("year_and_month_sort"),
        build_period_label(lit("W"), col("week_number")).alias("year_and_week"),
        build_sort_key("week_number").alias("year_and_week_sort"),
        year_start,
        year_end,
        "trading_month_number",
        month,
        month_start.alias("month_start"),
        when(last_day > year_end, year_end).otherwise(last_day).alias("month_end"),
        dates.week_start(day).alias("week_start"),
        dates.week_end(day).alias("week_end"),
        "week_number",
        dates.day_name(day).alias("day_name"),
        dayofweek(day).alias("day_of_week"),
        (datediff(day, month_start) + 1).alias("day_of_trading_month"),
    )


def require_contiguous(calendar_df: DataFrame) -> None:
    """Raise ``ValueError`` unless every date from the first to the last occurs exactly once."""
    span_days = datediff(F.max("calendar_date"), F.min("calendar_date")) + 1
    row_count, distinct_count, expected_count = calendar_df.agg(
        count("*"), count_distinct("calendar_date"), span_days
    ).first()
    if not row_count == distinct_count == expected_count:
        raise ValueError(
            f"the calendar spans {expected_count} days but has {row_count} rows for {distinct_count} dates"
        )
