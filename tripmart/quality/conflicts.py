"""Detect bookings that are individually valid but conflict with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_or_zero
from tripmart.operators.lookup import lookup_join
from tripmart.storage.scratch import materialize

SEAT_KEY = ["airline_id", "flight_number", "departure_date", "seat_number"]


def double_booked_seats(flights: DataFrame) -> DataFrame:
    """Find seats sold more than once per flight and date, with the revenue beyond the first sale.

    Nearly every seat is sold once, so the first pass counts only by a hash of the seat key. The
    few candidates are then grouped by the full key, which also eliminates hash collisions.
    """
    bookings = (
        flights.dropna(subset=["airline_id", "departure_date"])
        .select(*SEAT_KEY, "trip_id", "customer_id", "price")
        .withColumn("seat_hash", F.xxhash64(*SEAT_KEY))
    )
    duplicate_hashes = (
        bookings.groupBy("seat_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("seat_hash")
    )
    first_price = F.coalesce(F.min_by("price", "trip_id"), F.lit(0))
    return (
        lookup_join(bookings, materialize(duplicate_hashes), "seat_hash", "inner")
        .groupBy(*SEAT_KEY)
        .agg(
            F.count("*").alias("total_bookings"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.min("trip_id").alias("first_trip_id"),
            (sum_or_zero("price") - first_price).alias("excess_revenue"),
        )
        .filter(F.col("total_bookings") > 1)
    )


def find_overlapping_stays(hotels: DataFrame) -> DataFrame:
    """Find stays that share a night with the same customer's other stays, and count the overlaps.

    Avoids a self-join, since an agency may have millions of stays. A stay overlaps those that
    start before its check-out, minus those that have ended by its check-in. Both are running
    counts over a per-customer window, which holds at most one row per calendar date.
    """
    stays = hotels.select(
        "trip_id", "customer_id", "check_in_date", "check_out_date"
    ).filter(
        F.col("customer_id").isNotNull()
        & (F.col("check_in_date") < F.col("check_out_date"))
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    running_counts = materialize(
        stays.select(
            "customer_id",
            F.posexplode(F.array("check_in_date", "check_out_date")).alias(
                "is_end", "day"
            ),
        )
        .groupBy("customer_id", "day")
        .agg(F.sum(1 - F.col("is_end")).alias("begins"), F.sum("is_end").alias("ends"))
        .select(
            "customer_id",
            "day",
            (F.sum("begins").over(running_window) - F.col("begins")).alias(
                "begun_before"
            ),
            F.sum("ends").over(running_window).alias("ended_by"),
        )
    )

    joined_df = stays
    for date_col, count_col in (
        ("check_out_date", "begun_before"),
        ("check_in_date", "ended_by"),
    ):
        lookup_df = running_counts.select(
            "customer_id", F.col("day").alias(date_col), count_col
        )
        joined_df = lookup_join(
            joined_df, lookup_df, ["customer_id", date_col], keys_from=stays
        )
    overlap_count = F.col("begun_before") - F.col("ended_by") - 1
    return joined_df.filter(overlap_count > 0).select(
        *stays.columns, overlap_count.alias("overlapping_stays")
    )
