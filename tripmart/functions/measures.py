"""Booking counts, revenue and mean prices.

Booking metrics are additive, so they can be pre-aggregated at a fine grain before a join and
rolled up afterwards. The mean is derived last, so every booking has equal weight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOKING_METRIC_COLUMNS = ("total_bookings", "total_revenue", "priced_bookings")


def booking_metrics() -> list[Column]:
    """Return booking count and revenue aggregates. Revenue is null if every `price` is null."""
    return [
        F.count("*").alias("total_bookings"),
        F.sum("price").alias("total_revenue"),
        F.count("price").alias("priced_bookings"),
    ]


def sum_booking_metrics() -> list[Column]:
    """Return aggregates that roll up pre-aggregated booking metrics."""
    return [F.sum(name).alias(name) for name in BOOKING_METRIC_COLUMNS]


def mean_price(name: str = "avg_price") -> Column:
    """Derive the mean of the non-null prices from booking metrics, or null if there are none."""
    return F.try_divide("total_revenue", "priced_bookings").alias(name)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def stay_nights() -> Column:
    """Return the nights between check-in and check-out; negative if the dates are reversed."""
    return F.datediff("check_out_date", "check_in_date")
