"""Date keys and calendar attributes used across the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month names are right-padded with spaces to the length of the longest name.
NAME_WIDTH = 9


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def year_from_key(key: Column | str) -> Column:
    """Extract the year from a date key without joining the date dimension."""
    return F.floor(F.try_divide(key, F.lit(10_000))).cast("int")


def month_from_key(key: Column | str) -> Column:
    """Extract the month from a date key without joining the date dimension."""
    return F.floor(F.pmod(key, F.lit(10_000)) / 100).cast("int")


def date_from_key(key: Column | str) -> Column:
    """Convert a date key to a date without joining the date dimension."""
    return F.make_date(year_from_key(key), month_from_key(key), F.pmod(key, F.lit(100)))


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def is_weekend(date_col: Column | str) -> Column:
    return day_of_week(date_col).isin(0, 6)


def day_name(date_col: Column | str) -> Column:
    """Return the padded English name of the weekday."""
    sunday = F.lit("2000-01-02").cast("date")
    return _format_padded(F.date_add(sunday, day_of_week(date_col)), "EEEE")


def month_name(month: Column | str) -> Column:
    """Return the padded English name for a month number (1 to 12)."""
    return _format_padded(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _format_padded(reference_date: Column, pattern: str) -> Column:
    # Formatting uses the session time zone, and some zones have skipped whole days,
    # so names are derived from a reference date in the year 2000.
    return F.rpad(F.date_format(reference_date, pattern), NAME_WIDTH, " ")
