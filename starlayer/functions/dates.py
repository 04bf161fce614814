"""Date rules: integer dates and calendar-boundary differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# As-of date of every run unless a caller passes another one.
DEFAULT_AS_OF = dt.date(2025, 7, 1)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str | None) -> dt.date:
    """Resolve an ``as_of`` argument to a date, once per run."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def int_to_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL when the value is NULL, not positive, not exactly 8 digits, or
    names no real day (30 February, day 99). Computed with integer
    arithmetic rather than by formatting and parsing text.
    """
    v = _c(c).cast("int")
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    valid = (v.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
             & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))))
    return F.when(valid, F.make_date(year, month, day))


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from start to end: 31 Jan to 1 Feb is 1."""
    a, b = _c(start), _c(end)
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Year boundaries crossed from start to end: 31 Dec to 1 Jan is 1."""
    return F.year(_c(end)) - F.year(_c(start))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(c), "month")
