"""Validate and parse times and durations that the source stores as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DURATION_PATTERN = r"\A[0-9]{1,2}(?:h [0-9]{2}m|:[0-9]{2})\z"


def is_clock_time(time: Column) -> Column:
    """Check whether the string is a valid `HH:mm:ss` time. This format sorts chronologically."""
    return time.rlike(_CLOCK_TIME_PATTERN)


def seconds_of_day(time: Column) -> Column:
    """Parse a string that satisfies `is_clock_time` into seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(time, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return (hours * 60 + minutes) * 60 + seconds


def is_duration(duration: Column) -> Column:
    """Check whether the string is a duration formatted like `2h 05m` or `02:05`."""
    return duration.rlike(_DURATION_PATTERN)


def duration_minutes(duration: Column) -> Column:
    """Parse a string that satisfies `is_duration` into total minutes."""

    def to_minutes(hours: Column, minutes: Column) -> Column:
        return hours.try_cast("int") * 60 + minutes.try_cast("int")

    from_unit_format = to_minutes(
        F.substring_index(duration, "h", 1), F.substring(duration, -3, 2)
    )
    from_colon_format = to_minutes(
        F.substring_index(duration, ":", 1), F.substring(duration, -2, 2)
    )
    return F.when(duration.endswith("m"), from_unit_format).otherwise(from_colon_format)
