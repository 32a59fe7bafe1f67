"""Point-in-time joins and key mappings against the customer history.

Most bookings predate the history and are matched to the customer's earliest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import booking_metrics
from tripmart.operators import history
from tripmart.operators.asof import as_of_join
from tripmart.operators.history import VALID_FROM, VALID_TO
from tripmart.operators.ranges import with_dense_key
from tripmart.plans.bookings import union_bookings
from tripmart.sources.schemas import CUSTOMERS, FLIGHT_BOOKINGS


def flights_as_of(flights: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Join each flight booking to the customer version valid at the start of its departure date."""
    versions = dim_customer.select(
        "customer_id",
        "customer_key",
        "customer_country",
        "is_current",
        F.col("effective_date").alias(VALID_FROM),
        F.col("expiry_date").alias(VALID_TO),
    )
    bookings = flights.select(*FLIGHT_BOOKINGS.key, "customer_id", "departure_date")
    return as_of_join(
        bookings, versions, CUSTOMERS.key, F.col("departure_date").cast("timestamp_ntz")
    )


def revenue_by_country(
    flights: DataFrame, hotels: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate bookings and revenue by type and by point-in-time and current customer country."""
    # Only country changes create versions, since other attributes don't affect revenue attribution.
    country_history = history.build_scd2_versions(
        observations.select("customer_id", "customer_country", VALID_FROM),
        CUSTOMERS.key,
    ).withColumnRenamed("customer_country", "country_then")
    unbounded_window = history.history_window(CUSTOMERS.key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    country_history = country_history.withColumn(
        "country_now", F.last("country_then").over(unbounded_window)
    )

    bookings = union_bookings(flights, hotels, "customer_id", "trip_id", "price")
    start_of_day = F.col("full_date").cast("timestamp_ntz")
    return (
        as_of_join(bookings, country_history, CUSTOMERS.key, start_of_day, "inner")
        .groupBy("booking_type", "country_then", "country_now")
        .agg(*booking_metrics())
        .drop("priced_bookings")
    )


def build_key_mapping(initial_load: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Map each customer's initial-load key to their earliest and latest keys in `dim_customer`."""
    old_keys = with_dense_key(
        initial_load.select("customer_id"), "old_key", ["customer_id"]
    )
    new_keys = dim_customer.groupBy("customer_id").agg(
        F.min("customer_key").alias("new_key"),
        F.max("customer_key").alias("current_key"),
    )
    return old_keys.join(new_keys, "customer_id")
