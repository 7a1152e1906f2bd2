"""Reference dates and calendar arithmetic.

Jobs never read the clock: they take an ``as_of`` text such as
``"2024-10-31 00:00:00"`` and turn it into a typed literal, so Catalyst folds
every cut-off into a constant that reaches the Parquet scan as a pushed filter.
Input timestamps are ``timestamp_ntz`` (wall time), and so are the literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str) -> Column:
    """A ``timestamp_ntz`` literal from text."""
    return F.lit(value).cast("timestamp_ntz")


def day(value: str) -> Column:
    """The date part of a reference time, as a ``date`` literal."""
    return F.to_date(ts(value))


def months_before(value: str, months: int) -> Column:
    """``value`` minus ``months`` calendar months, time of day kept.

    The day is clamped to the end of a shorter month (31 Oct - 1 month is
    30 Sep), as SQL interval arithmetic does.
    """
    return F.timestamp_add("MONTH", F.lit(-months), ts(value))


def days_months_before(value: str, months: int) -> Column:
    """The date of ``value`` minus ``months`` calendar months."""
    return F.add_months(day(value), -months)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def whole_months_between(start: Column, end: Column) -> Column:
    """Whole calendar months elapsed from ``start`` to ``end``.

    31 Jan to 30 Apr is 2 months: a month counts only once its day and time
    are reached again.
    """
    return F.timestamp_diff("MONTH", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))


def year_month(c: Column) -> Column:
    """``yyyy-MM`` label of a timestamp."""
    return F.date_format(c, "yyyy-MM")
