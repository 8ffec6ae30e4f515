"""Tests for date and time functions, using pandas and the standard library as references."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pandas as pd
import pytest
from pandas.tseries import offsets
from pyspark.sql.functions import array, col, date_add, lit, struct

from tallyloom.functions import dates, schedules
from tests.support import evaluate, settings

DAYS = [day.date() for day in pd.date_range("2023-12-28", "2024-04-03")] + [
    date(1969, 12, 31),
    date(2000, 12, 30),
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29, 1),
    datetime(2025, 11, 30, 23, 30),
]


@pytest.fixture(autouse=True)
def foreign_time_zone(spark):
    """Set a non-UTC session time zone to verify that results do not depend on it."""
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


def evaluate_on_timestamps(spark, expression):
    return evaluate(
        spark, expression, [ts.replace(tzinfo=UTC) for ts in TIMESTAMPS], "timestamp"
    )


def test_two_digit_years_pivot_at_69(spark):
    parsed = evaluate(
        spark, dates.parse_date("x", "M/d/yy"), ["1/2/68", "12/31/69", "02/29/00"]
    )
    assert parsed == [date(2068, 1, 2), date(1969, 12, 31), date(2000, 2, 29)]


def test_parse_date_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "29/2/2026",
        "1/13/2026",
        "001/1/2026",
        " 1/1/2026",
        "1/1/2026\n",
        "1/1/26",
        "1/1/0000",
    ]
    assert evaluate(spark, dates.parse_date("x", "d/M/yyyy"), inputs) == [None] * len(
        inputs
    )


def test_parse_timestamp_uses_first_matching_format_in_utc(spark):
    parsed = dates.parse_timestamp(
        "x", "yyyy/MM/dd", "yyyy-MM-dd HH:mm:ss", "d.M.yyyy H:mm"
    )
    inputs = [
        "2025/04/01",
        "2021-03-14 02:35:15",
        "3.4.2020 7:05",
        "3x4x2020 7:05",
        "2021-03-08 24:00:00",
    ]
    expected = [
        datetime(2025, 4, 1),
        datetime(2021, 3, 14, 2, 35, 15),
        datetime(2020, 4, 3, 7, 5),
        None,
        None,
    ]
    assert evaluate(spark, parsed, inputs) == expected


def test_parse_date_rejects_incomplete_format():
    with pytest.raises(ValueError, match="needs a day"):
        dates.parse_date("x", "MM/yyyy")


def test_parse_clock_time_requires_12_hour_format(spark):
    inputs = [
        "12:00 AM",
        "12:30 PM",
        "9:05 PM",
        "09:05 AM",
        "13:00 PM",
        "0:10 AM",
        "9:05",
        None,
    ]
    assert evaluate(spark, dates.parse_clock_time("x"), inputs) == [
        0,
        45_000,
        75_900,
        32_700,
        None,
        None,
        None,
        None,
    ]


def test_parse_duration_matches_pandas(spark):
    inputs = ["5 minutes", "3 days 2 hours 5 minutes", "-1 day", "1 hour, 1 second"]
    expected = [pd.Timedelta(text).total_seconds() for text in inputs]
    assert (
        evaluate(spark, dates.parse_duration("x"), [*inputs, "", "soon", "3", None])
        == expected + [None] * 4
    )


def test_timestamp_extraction_and_truncation_use_utc(spark):
    assert evaluate_on_timestamps(spark, dates.utc_date("x")) == [
        ts.date() for ts in TIMESTAMPS
    ]
    assert evaluate_on_timestamps(spark, dates.to_utc_ntz("x")) == TIMESTAMPS
    assert evaluate_on_timestamps(spark, dates.seconds_of_day("x")) == [
        86_399,
        3600,
        84_600,
    ]
    assert evaluate_on_timestamps(spark, dates.floor_timestamp("x", 3600)) == [
        pd.Timestamp(ts).floor("h") for ts in TIMESTAMPS
    ]
    day_starts = evaluate_on_timestamps(spark, dates.start_of_day(dates.utc_date("x")))
    assert day_starts == [pd.Timestamp(ts).normalize() for ts in TIMESTAMPS]


def test_make_utc_timestamp_from_components(spark):
    timestamp = dates.make_utc_timestamp(2024, 2, col("x"), hour=23, second=59)
    assert evaluate(spark, timestamp, [29, 30, None], "int") == [
        datetime(2024, 2, 29, 23, 0, 59),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "offset",
    [
        {"days": -5},
        {"months": 3},
        {"years": -1},
        {"years": 1, "months": 3, "hours": 14},
    ],
)
def test_shift_timestamp_clamps_to_month_end(spark, offset):
    expected = [ts + pd.DateOffset(**offset) for ts in TIMESTAMPS]
    assert (
        evaluate_on_timestamps(spark, dates.shift_timestamp("x", **offset)) == expected
    )


@pytest.mark.parametrize(
    ("period", "start", "end"),
    [
        ("month", offsets.MonthBegin(), offsets.MonthEnd()),
        ("quarter", offsets.QuarterBegin(startingMonth=1), offsets.QuarterEnd()),
        ("year", offsets.YearBegin(), offsets.YearEnd()),
    ],
)
def test_next_and_previous_boundaries_exclude_input_date(spark, period, start, end):
    boundary_funcs = [
        dates.next_start,
        dates.previous_start,
        dates.next_end,
        dates.previous_end,
    ]
    expected = [
        [
            boundary.date()
            for boundary in (day + start, day - start, day + end, day - end)
        ]
        for day in DAYS
    ]
    assert (
        evaluate(
            spark, array(*[func("x", period) for func in boundary_funcs]), DAYS, "date"
        )
        == expected
    )
    flags = array(dates.is_start_of("x", period), dates.is_end_of("x", period))
    expected_flags = [
        [offset.is_on_offset(pd.Timestamp(day)) for offset in (start, end)]
        for day in DAYS
    ]
    assert evaluate(spark, flags, DAYS, "date") == expected_flags


def test_weeks_run_from_sunday_to_saturday(spark):
    week = struct(dates.week_start("x"), dates.week_end("x"), dates.day_name("x"))
    assert evaluate(spark, week, [date(2025, 3, 1), date(2025, 3, 2)], "date") == [
        (date(2025, 2, 23), date(2025, 3, 1), "Saturday"),
        (date(2025, 3, 2), date(2025, 3, 8), "Sunday"),
    ]


@pytest.mark.parametrize("now", [datetime(2024, 1, 1), datetime(2024, 1, 1, 12)])
def test_days_until_rounds_down(spark, now):
    expected = [(pd.Timestamp(day) - now).days for day in DAYS]
    assert evaluate(spark, dates.days_until("x", now), DAYS, "date") == expected


def test_is_anniversary_handles_leap_day(spark):
    days = [
        date(2016, 2, 29),
        date(2020, 2, 29),
        date(2021, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 29),
    ]
    actual = evaluate(
        spark, dates.is_anniversary("x", lit(date(2020, 2, 29))), days, "date"
    )
    assert actual == [False, True, True, False, True]


@pytest.mark.parametrize(
    ("frequency", "make"),
    [
        ("B", schedules.business_days),
        ("W-SUN", lambda: schedules.weekly_cadence("sunday")),
        ("W-FRI", lambda: schedules.weekly_cadence("friday")),
        ("MS", lambda: schedules.period_starts("month")),
        ("QS", lambda: schedules.period_starts("quarter")),
        ("ME", lambda: schedules.period_ends("month")),
        ("YE", lambda: schedules.period_ends("year")),
    ],
)
def test_cadences_match_pandas_date_range(spark, frequency, make):
    cadence = make()
    ranges = array(
        cadence.between("x", date_add("x", 40)),
        cadence.first(7, "x"),
        cadence.last(7, "x"),
    )

    def get_expected_ranges(day: date) -> list[list[date]]:
        bounds = [
            {"start": day, "end": day + timedelta(40)},
            {"start": day, "periods": 7},
            {"end": day, "periods": 7},
        ]
        return [list(pd.date_range(**kwargs, freq=frequency).date) for kwargs in bounds]

    assert evaluate(spark, ranges, DAYS, "date") == [
        get_expected_ranges(day) for day in DAYS
    ]


def test_stepped_ranges_are_inclusive_and_can_be_empty(spark):
    every_other_day = schedules.date_range(lit(date(2025, 3, 8)), "x", days=2)
    end_dates = [date(2025, 3, 12), date(2025, 3, 7), None]
    assert evaluate(spark, every_other_day, end_dates, "date") == [
        [date(2025, 3, day) for day in (8, 10, 12)],
        [],
        [],
    ]

    step = timedelta(days=24, hours=3)
    actual = evaluate_on_timestamps(
        spark, schedules.timestamp_range("x", dates.shift_timestamp("x", days=50), step)
    )
    assert actual == [[ts, ts + step, ts + 2 * step] for ts in TIMESTAMPS]
