"""Date ranges as array columns: fixed steps, calendar anchors and fixed counts.

A cadence maps its dates to consecutive integer indices. Ranges are built from a sequence of indices, which avoids
generating every date and filtering out those that are not in the cadence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_add,
    date_sub,
    datediff,
    floor,
    least,
    lit,
    make_dt_interval,
    month,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    year,
)

from tallyloom.functions.dates import MONTHS_PER_PERIOD
from tallyloom.functions.names import ColumnLike, as_column

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Indices are relative to a date that starts a week, a month, a quarter and a year.
_ORIGIN = date(2001, 1, 1)


def _floor_div(dividend: Column, divisor: int) -> Column:
    return floor(dividend / divisor).cast("int")


def _run(first: Column, last: Column, step: int = 1) -> Column:
    return when(first <= last, sequence(first, last, lit(step))).otherwise(array())


@dataclass(frozen=True)
class Cadence:
    """A set of recurring dates, defined by mappings between dates and indices.

    ``number_from`` returns the index of the first occurrence on or after a date; ``date_of`` maps an index to its date.
    """

    number_from: Callable[[Column], Column]
    date_of: Callable[[Column], Column]

    def between(self, start: ColumnLike, end: ColumnLike) -> Column:
        """Return the occurrences between ``start`` and ``end``, inclusive."""
        return transform(
            _run(self.number_from(as_column(start)), self._number_until(end)),
            self.date_of,
        )

    def first(self, count: int, on_or_after: ColumnLike) -> Column:
        """Return the first ``count`` occurrences on or after a date."""
        index = self.number_from(as_column(on_or_after))
        return transform(_run(index, index + count - 1), self.date_of)

    def last(self, count: int, on_or_before: ColumnLike) -> Column:
        """Return the last ``count`` occurrences on or before a date, in ascending order."""
        index = self._number_until(on_or_before)
        return transform(_run(index - count + 1, index), self.date_of)

    def _number_until(self, day: ColumnLike) -> Column:
        return self.number_from(date_add(as_column(day), 1)) - 1


def business_days() -> Cadence:
    """Return a Monday-to-Friday cadence. Holidays are not taken into account."""
    origin = lit(_ORIGIN)
    return Cadence(
        lambda day: 5 * _floor_div(datediff(day, origin), 7)
        + least(F.weekday(day), lit(5)),
        lambda index: date_add(origin, index + 2 * _floor_div(index, 5)),
    )


def weekly_cadence(weekday: str) -> Cadence:
    """Return a weekly cadence on ``weekday``, given as a lowercase English name."""
    origin = lit(_ORIGIN + timedelta(days=WEEKDAYS.index(weekday)))
    return Cadence(
        lambda day: _floor_div(datediff(day, origin) + 6, 7),
        lambda index: date_add(origin, 7 * index),
    )


def period_ends(period: str) -> Cadence:
    """Return a cadence on the last day of every ``month``, ``quarter`` or ``year``."""
    months = MONTHS_PER_PERIOD[period]
    return Cadence(
        lambda day: _floor_div(
            12 * (year(day) - _ORIGIN.year) + month(day) - 1, months
        ),
        lambda index: date_sub(add_months(lit(_ORIGIN), months * (index + 1)), 1),
    )


def period_starts(period: str) -> Cadence:
    """Return a cadence on the first day of every ``month``, ``quarter`` or ``year``."""
    ends = period_ends(period)
    return Cadence(
        lambda day: ends.number_from(date_sub(day, 1)),
        lambda index: date_add(ends.date_of(index), 1),
    )


def date_range(start: ColumnLike, end: ColumnLike, days: int = 1) -> Column:
    """Return the dates from ``start`` to ``end``, inclusive, in steps of ``days``."""
    first, last = as_column(start), as_column(end)
    return when(
        first <= last, sequence(first, last, make_dt_interval(lit(days)))
    ).otherwise(array())


def timestamp_range(start: ColumnLike, end: ColumnLike, step: timedelta) -> Column:
    """Return the timestamps from ``start`` to ``end``, inclusive, at intervals of ``step``."""
    micros = _run(
        unix_micros(as_column(start)),
        unix_micros(as_column(end)),
        step // timedelta(microseconds=1),
    )
    return transform(micros, timestamp_micros)
