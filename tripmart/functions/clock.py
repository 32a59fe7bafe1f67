"""Exact arithmetic on source timestamps, which have microsecond precision and no time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def epoch_micros(column_name: str) -> Column:
    """Convert a timestamp column to epoch microseconds, without time zone conversion."""
    # `timestamp_diff` would depend on the session time zone and its daylight saving transitions.
    return F.expr(
        f"({column_name} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def floor_div(divisor: int, value: Column) -> Column:
    """Return the floor of `value / divisor`, avoiding floating point precision loss."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
