"""Flight and hotel price reports, by month and by travel class.

Facts are pre-aggregated by dimension key to reduce the input to the dimension joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import month_name, month_from_key, year_from_key
from tripmart.functions.measures import sum_booking_metrics, mean_price, booking_metrics
from tripmart.plans.star import Star


def monthly_ticket_price(star: Star) -> DataFrame:
    """Return the average ticket price by departure month."""
    return (
        _aggregate_by_month(star)
        .select(
            "year",
            month_name("month").alias("month_name"),
            "month",
            mean_price("avg_ticket_price"),
            "total_bookings",
        )
        .orderBy("year", "month")
    )


def monthly_airline_price(star: Star) -> DataFrame:
    """Return the average ticket price by month and airline, combining airlines that share a name."""
    return (
        _aggregate_by_month(star, "airline_key")
        .join(star["dim_airline"], "airline_key")
        .groupBy("year", "month", "airline_name")
        .agg(*sum_booking_metrics())
        .select(
            "year",
            "month",
            month_name("month").alias("month_name"),
            "airline_name",
            mean_price("avg_ticket_price"),
            "total_bookings",
        )
        .orderBy("year", "month", F.asc_nulls_last("airline_name"))
    )


def monthly_hotel_price(star: Star) -> DataFrame:
    """Return the average price per stay and per night, by check-in month.

    The price per night only includes stays with a non-null price and at least one night.
    """
    nights = F.col("stay_duration_days")
    price = F.col("price")
    is_billable = price.isNotNull() & (nights > 0)
    return (
        star["fct_hotel_bookings"]
        .groupBy(F.col("check_in_date_key").alias("date_key"))
        .agg(
            *booking_metrics(),
            F.sum(F.when(is_billable, price)).alias("billed"),
            F.sum(F.when(is_billable, nights)).alias("nights"),
        )
        .join(star["dim_date"], "date_key")
        .groupBy("year", "month")
        .agg(
            *sum_booking_metrics(),
            (F.sum("billed") / F.sum("nights")).alias("price_per_night"),
        )
        .select("year", "month", "total_bookings", mean_price(), "price_per_night")
        .orderBy("year", "month")
    )


def travel_classes(star: Star) -> DataFrame:
    """Return `prices_by_class` sorted by booking count, descending."""
    return prices_by_class(star).orderBy(
        F.desc("total_bookings"), F.asc_nulls_last("travel_class")
    )


def prices_by_class(star: Star) -> DataFrame:
    """Return the flight booking count and average, min and max price by raw travel class value."""
    return (
        star["fct_flight_bookings"]
        .groupBy("travel_class")
        .agg(
            *booking_metrics(),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(
            "travel_class", "total_bookings", mean_price(), "min_price", "max_price"
        )
    )


def _aggregate_by_month(star: Star, *by: str) -> DataFrame:
    date_key = F.col("departure_date_key")
    return (
        star["fct_flight_bookings"]
        .filter(date_key.isNotNull())
        .groupBy(
            year_from_key(date_key).alias("year"),
            month_from_key(date_key).alias("month"),
            *by,
        )
        .agg(*booking_metrics())
    )
