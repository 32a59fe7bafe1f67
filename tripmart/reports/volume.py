"""Daily booking volume reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.dates import date_from_key
from tripmart.plans.star import Star


def daily_volume(star: Star) -> DataFrame:
    """Return bookings, revenue and average price by date and booking type, earliest first."""
    return (
        star["fct_daily_bookings"]
        .dropna(subset="date_key")
        .withColumn("full_date", date_from_key("date_key"))
        .select(
            "full_date", "booking_type", "total_bookings", "total_revenue", "avg_price"
        )
        .orderBy("full_date", "booking_type")
    )


def earliest_daily_volume(star: Star, count: int = 20) -> DataFrame:
    """Return the first `count` rows of `daily_volume`."""
    return daily_volume(star).limit(count)
