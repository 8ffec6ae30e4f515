"""Date and time parsing, and calendar arithmetic.

Timestamps are parsed and shifted in UTC regardless of the session time zone, so a job produces the same results on
every cluster.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_make_timestamp,
    try_multiply,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tallyloom.functions.names import ColumnLike, as_column
from tallyloom.functions.values import case_when

Part = Column | int

SECONDS_PER_DAY = 86_400
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
SECONDS_PER_UNIT = {
    "week": 7 * SECONDS_PER_DAY,
    "day": SECONDS_PER_DAY,
    "hour": 3600,
    "minute": 60,
    "second": 1,
}

_FIELD_LETTERS = "yMdHms"
# Year width -> century prefix -> regex for the year digits. Two-digit years 69 to 99 map to the 1900s.
_YEAR_DIGITS = {
    4: {"": "(?!0000)[0-9]{4}"},
    2: {"19": "69|[7-9][0-9]", "20": "[0-9]{2}"},
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. A naive ``dt`` is treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def make_utc_timestamp(
    year: Part,
    month: Part,
    day: Part,
    hour: Part = 0,
    minute: Part = 0,
    second: Part = 0,
) -> Column:
    """Build a timestamp from UTC date and time components, or return null if they are invalid."""
    return try_make_timestamp(
        *map(lit, (year, month, day, hour, minute, second, "UTC"))
    )


def to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(as_column(timestamp)), expr(_EPOCH_NTZ)
    )


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(as_column(timestamp)) / SECONDS_PER_DAY).cast("int")
    )


def start_of_day(day: ColumnLike) -> Column:
    """Return the timestamp of midnight UTC on the date."""
    return timestamp_seconds(unix_date(as_column(day)).cast("bigint") * SECONDS_PER_DAY)


def periods_since_epoch(timestamp: ColumnLike, seconds: int) -> Column:
    """Count the whole periods of length ``seconds`` from the epoch to the timestamp. This cannot overflow."""
    return floor(unix_seconds(as_column(timestamp)) / seconds)


def floor_timestamp(timestamp: ColumnLike, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch, or return null if out of range."""
    return timestamp_micros(
        try_multiply(periods_since_epoch(timestamp, seconds), lit(seconds * 10**6))
    )


def shift_timestamp(
    timestamp: ColumnLike, *, years: int = 0, months: int = 0, **duration: float
) -> Column:
    """Shift a timestamp by calendar months, clamping to the month end, then by ``days``, ``hours`` and so on."""
    column = as_column(timestamp)
    day = utc_date(column)
    days = (
        datediff(add_months(day, 12 * years + months), day)
        if years or months
        else lit(0)
    )
    micros = days.cast("bigint") * (SECONDS_PER_DAY * 10**6) + timedelta(
        **duration
    ) // timedelta(microseconds=1)
    return timestamp_micros(unix_micros(column) + micros)


def _iso_rewrites(fmt: str) -> list[tuple[str, str]]:
    """Build the (regex, replacement) pairs that convert strings in format ``fmt`` to ISO format.

    Each field is a capture group named after its letter, so ``d/M/yyyy`` is rewritten to ``${y}-${M}-${d} 00:00:00Z``.
    """
    tokens = re.findall(r"y+|M+|d+|H+|m+|s+|.", fmt)
    widths = {token[0]: len(token) for token in tokens if token[0] in _FIELD_LETTERS}
    if widths.get("y") not in _YEAR_DIGITS or not {"M", "d"} <= set(widths):
        raise ValueError(
            f"the layout {fmt!r} needs a day, a month and a year of two or four digits"
        )
    fields = {
        letter: "${" + letter + "}" if letter in widths else "00"
        for letter in _FIELD_LETTERS
    }
    iso_template = "{y}-{M}-{d} {H}:{m}:{s}Z".format(**fields)

    def token_to_regex(token: str, year_digits: str) -> str:
        if token[0] not in _FIELD_LETTERS:
            return re.escape(token)
        digits = year_digits if token[0] == "y" else "[0-9]{%d,2}" % len(token)
        return f"(?<{token[0]}>{digits})"

    return [
        (
            r"\A"
            + "".join(token_to_regex(token, year_digits) for token in tokens)
            + r"\z",
            century + iso_template,
        )
        for century, year_digits in _YEAR_DIGITS[widths["y"]].items()
    ]


def _to_iso_string(text: ColumnLike, formats: Sequence[str]) -> Column:
    """Convert text to ISO using the first matching format. Spark's parser is slower and accepts ``001`` as a day."""
    column = as_column(text)
    rewrites = [rewrite for fmt in formats for rewrite in _iso_rewrites(fmt)]
    return case_when(
        (column.rlike(pattern), regexp_replace(column, pattern, repl))
        for pattern, repl in rewrites
    )


def parse_timestamp(text: ColumnLike, *formats: str) -> Column:
    """Parse a UTC timestamp using the first matching numeric format, such as ``M/d/yy HH:mm``; null if invalid."""
    return _to_iso_string(text, formats).try_cast("timestamp_ltz")


def parse_date(text: ColumnLike, *formats: str) -> Column:
    """Parse a date using the first matching numeric format; null if none matches or the date is invalid."""
    return _to_iso_string(text, formats).try_cast("date")


def parse_clock_time(text: ColumnLike) -> Column:
    """Parse a 12-hour time such as ``9:05 PM`` into seconds since midnight; null if invalid."""
    column = as_column(text)
    timestamp = try_to_timestamp(concat(column, lit(" Z")), lit("h:mm a X"))
    return when(
        column.rlike(r"(?i)\A(0?[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"),
        unix_seconds(timestamp).cast("int"),
    )


def seconds_of_day(timestamp: ColumnLike) -> Column:
    """Return the seconds since midnight UTC, for filtering by time of day."""
    return pmod(unix_seconds(as_column(timestamp)), lit(SECONDS_PER_DAY)).cast("int")


def parse_duration(text: ColumnLike) -> Column:
    """Parse a duration such as ``3 days 2 hours`` or ``-5 minutes`` into seconds; null if invalid."""
    column = as_column(text)
    units_pattern = "".join(
        f"(?:([0-9]{{1,9}}) *{unit}s?[ ,]*)?" for unit in SECONDS_PER_UNIT
    )
    pattern = rf"(?i)\A-?(?=[0-9]){units_pattern}\z"
    seconds = lit(0)
    for group, unit_seconds in enumerate(SECONDS_PER_UNIT.values(), start=1):
        seconds += (
            coalesce(regexp_extract(column, pattern, group).try_cast("bigint"), lit(0))
            * unit_seconds
        )
    return when(
        column.rlike(pattern), when(column.startswith("-"), -seconds).otherwise(seconds)
    )


def days_until(day: ColumnLike, as_of: datetime) -> Column:
    """Count the days from ``as_of`` to the start of ``day``, rounded down, so a day in progress gives -1."""
    last_started_day = utc_date(
        shift_timestamp(timestamp_literal(as_of), microseconds=-1)
    )
    return datediff(as_column(day), last_started_day) - 1


def day_name(day: ColumnLike) -> Column:
    """Return the full English name of the weekday."""
    return date_format(as_column(day), "EEEE")


def week_start(day: ColumnLike) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(as_column(day), dayofweek(as_column(day)) - 1)


def week_end(day: ColumnLike) -> Column:
    """Return the Saturday on or after the date."""
    return date_add(week_start(day), 6)


def next_start(day: ColumnLike, period: str) -> Column:
    """Return the earliest ``month``, ``quarter`` or ``year`` start strictly after the date."""
    return add_months(trunc(as_column(day), period), MONTHS_PER_PERIOD[period])


def previous_start(day: ColumnLike, period: str) -> Column:
    """Return the latest period start strictly before the date."""
    return trunc(date_sub(as_column(day), 1), period)


def next_end(day: ColumnLike, period: str) -> Column:
    """Return the earliest period end strictly after the date."""
    return date_sub(next_start(date_add(as_column(day), 1), period), 1)


def previous_end(day: ColumnLike, period: str) -> Column:
    """Return the latest period end strictly before the date."""
    return date_sub(trunc(as_column(day), period), 1)


def is_start_of(day: ColumnLike, period: str) -> Column:
    """Check whether the date is the first day of its period."""
    return as_column(day) == trunc(as_column(day), period)


def is_end_of(day: ColumnLike, period: str) -> Column:
    """Check whether the date is the last day of its period."""
    return is_start_of(date_add(as_column(day), 1), period)


def is_anniversary(day: ColumnLike, origin: Column) -> Column:
    """Check whether the date is ``origin`` or an anniversary of it. 29 February maps to the 28th in non-leap years."""
    years = F.year(as_column(day)) - F.year(origin)
    return (years >= 0) & (as_column(day) == add_months(origin, 12 * years))
