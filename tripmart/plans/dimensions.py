"""The six dimension tables. Surrogate keys are sequential from 1, in natural key order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import dates
from tripmart.operators.history import VALID_FROM, VALID_TO
from tripmart.operators.ranges import with_dense_key
from tripmart.sources.schemas import (
    AIRCRAFTS,
    AIRLINES,
    AIRPORTS,
    CUSTOMERS,
    HOTEL,
    SourceTable,
)


def dim_aircraft(aircrafts: DataFrame) -> DataFrame:
    return _build_scd1_dimension(aircrafts, AIRCRAFTS, "aircraft_key")


def dim_airline(airlines: DataFrame) -> DataFrame:
    return _build_scd1_dimension(airlines, AIRLINES, "airline_key")


def dim_airport(airports: DataFrame) -> DataFrame:
    return _build_scd1_dimension(airports, AIRPORTS, "airport_key")


def dim_hotel(hotel: DataFrame) -> DataFrame:
    return _build_scd1_dimension(hotel, HOTEL, "hotel_key")


def _build_scd1_dimension(
    df: DataFrame, table: SourceTable, surrogate_key: str
) -> DataFrame:
    """Build an SCD Type 1 dimension from the current source rows, keeping no history."""
    return with_dense_key(df.select(*table.columns), surrogate_key, table.key)


def detect_hotel_changes(previous: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Add each hotel's previous surrogate key and `change_kind` to the refreshed dimension."""
    attributes = F.struct(*HOTEL.attributes)
    previous_state = previous.select(
        "hotel_id",
        F.col("hotel_key").alias("previous_hotel_key"),
        attributes.alias("before"),
    )
    change_kind = (
        F.when(F.col("previous_hotel_key").isNull(), "new")
        .when(attributes.eqNullSafe(F.col("before")), "same")
        .otherwise("changed")
    )
    return refreshed.join(previous_state, "hotel_id", "left").select(
        *refreshed.columns, "previous_hotel_key", change_kind.alias("change_kind")
    )


def dim_customer(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 dimension from stored history, with validity dates and a current flag."""
    versions = history.select(
        *CUSTOMERS.columns,
        F.col(VALID_FROM).alias("effective_date"),
        F.col(VALID_TO).alias("expiry_date"),
        F.col(VALID_TO).isNull().alias("is_current"),
    )
    return with_dense_key(versions, "customer_key", ["customer_id", "effective_date"])


def current_customers(dim_df: DataFrame) -> DataFrame:
    """Return the current version of each customer, which the fact tables reference."""
    return dim_df.filter("is_current").drop("expiry_date", "is_current")


def booking_date_range(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return one row with the earliest departure or check-in and latest departure or check-out."""
    departure = F.col("departure_date")
    intervals = flights.select(departure.alias("start"), departure.alias("end")).union(
        hotels.select("check_in_date", "check_out_date")
    )
    return intervals.agg(
        F.min("start").alias("first_date"), F.max("end").alias("last_date")
    )


def calendar_days(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return every `full_date` in the booking date range, or no rows if it is null or reversed."""
    date_range = booking_date_range(flights, hotels).filter(
        F.col("first_date") <= F.col("last_date")
    )
    return date_range.select(
        F.explode(F.sequence("first_date", "last_date")).alias("full_date")
    )


def dim_date(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Build a gap-free date dimension. Uses ISO weeks, so early January can fall in week 53."""
    day = F.col("full_date")
    return calendar_days(flights, hotels).select(
        dates.date_key(day).alias("date_key"),
        day,
        dates.day_of_week(day).alias("day_of_week"),
        dates.day_name(day).alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month"),
        dates.month_name(F.month(day)).alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        dates.is_weekend(day).alias("is_weekend"),
    )
