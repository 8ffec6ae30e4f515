"""Tests for the 4-5-4 trading calendar."""

from __future__ import annotations

from datetime import date

import pytest

from tallyloom.operators.trading_calendar import (
    TradingYear,
    month_rules,
    require_contiguous,
    build_trading_calendar,
)
from tests.support import to_indexed_pandas

LONG_YEAR = TradingYear("2025 - 26", date(2025, 1, 26), date(2026, 1, 31))
SHORT_YEAR = TradingYear("2026 - 27", date(2026, 2, 1), date(2027, 1, 30))
IRREGULAR_YEAR = TradingYear("2024", date(2024, 1, 31), date(2025, 1, 14))


def test_date_has_all_calendar_attributes(spark):
    row = to_indexed_pandas(
        build_trading_calendar(spark, [LONG_YEAR]), "calendar_date"
    ).loc[date(2025, 3, 1)]
    labels = [f"2025 - 26 - {period}" for period in ("SS", "H1", "Q1", "Mar")]
    assert list(row) == [
        *[
            "2025 - 26",
            *labels,
            202502,
            "2025 - 26 - W5",
            202505,
            LONG_YEAR.start,
            LONG_YEAR.end,
        ],
        *[
            2,
            "March",
            date(2025, 2, 23),
            date(2025, 3, 29),
            date(2025, 2, 23),
            date(2025, 3, 1),
            5,
            "Saturday",
            7,
            7,
        ],
    ]


@pytest.mark.parametrize(
    ("year", "january_days"), [(LONG_YEAR, 35), (SHORT_YEAR, 28), (IRREGULAR_YEAR, 17)]
)
def test_month_boundaries_match_first_and_last_dates(spark, year, january_days):
    pdf = to_indexed_pandas(
        build_trading_calendar(spark, [year]), "calendar_date"
    ).reset_index()
    dates_by_month = pdf.groupby("trading_month_number").calendar_date
    assert (pdf.month_start == dates_by_month.transform("min")).all()
    assert (pdf.month_end == dates_by_month.transform("max")).all()
    assert (pdf.day_of_trading_month == dates_by_month.cumcount() + 1).all()
    assert dates_by_month.size()[12] == january_days
    assert [label.rpartition(" ")[2] for label in pdf.year_and_month.unique()[3:7]] == [
        "May",
        "June",
        "July",
        "Aug",
    ]


def test_month_is_null_for_weeks_without_matching_rule(spark):
    rules_df = month_rules(spark, [LONG_YEAR], end_weeks=range(4, 49, 4))
    pdf = to_indexed_pandas(
        build_trading_calendar(spark, [LONG_YEAR], rules_df), "calendar_date"
    )
    assert (pdf.month_start.isna() == (pdf.week_number > 48)).all()


def test_rejects_gaps_duplicate_dates_and_invalid_years(spark):
    calendar_df = build_trading_calendar(spark, [LONG_YEAR, SHORT_YEAR])
    require_contiguous(calendar_df)
    for invalid_df in (
        calendar_df.where("week_number <> 9"),
        calendar_df.union(calendar_df.limit(1)),
    ):
        with pytest.raises(ValueError, match="the calendar spans"):
            require_contiguous(invalid_df)
    with pytest.raises(ValueError, match="ends before"):
        TradingYear("2025", LONG_YEAR.end, LONG_YEAR.start)
    with pytest.raises(ValueError, match="four-digit"):
        TradingYear("FY25", LONG_YEAR.start, LONG_YEAR.end)
