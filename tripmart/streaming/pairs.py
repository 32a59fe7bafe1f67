"""Match flight and hotel bookings for the same trip across two CDC streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import MICROS_PER_HOUR, epoch_micros, floor_div
from tripmart.operators.skew import explode_salts, detect_hot_keys, assign_salt
from tripmart.plans.warehouse import Warehouse
from tripmart.streaming.repeats import deduplicate_inserts
from tripmart.streaming.sinks import append_idempotently, foreach_batch_sink
from tripmart.streaming.stream import Feed, StreamingJob

NAME = "flight_hotel_pairs"
PAIR_SCHEMA = (
    "flight_change_id bigint, hotel_change_id bigint, trip_id bigint,"
    " flight_price int, hotel_price int, hotel_first boolean"
)
MATCH_WINDOW = 24 * MICROS_PER_HOUR
TIME_BUCKET_WIDTH = 2 * MATCH_WINDOW

_JOIN_KEYS = ["trip_id", "slot", "is_new_flight"]


def flight_hotel_pairs(
    warehouse: Warehouse, flight_changes: Feed, hotel_changes: Feed
) -> StreamingJob:
    """Match new flight and hotel bookings for the same trip made within 24 hours of each other.

    Bookings are buffered indefinitely in a table for later matches. A stream-stream join has fixed
    state partitioning, whereas this approach can salt the hot keys of each micro-batch.
    """
    buffer_table = warehouse.live("new_bookings")
    pairs_table = warehouse.live(NAME)

    def read_changes(changes: Feed, is_flight: bool) -> DataFrame:
        derived_cols = (
            F.lit(is_flight).alias("is_flight"),
            epoch_micros("changed_at").alias("at"),
        )
        return changes(NAME).select(
            "change_id", "change_type", "trip_id", "price", *derived_cols
        )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(
            buffer_table,
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        version = buffer_table.current()
        min_time, max_time = version.added().agg(F.min("at"), F.max("at")).first()
        if min_time is not None:
            candidates_df = version.read().filter(
                F.col("at").between(min_time - MATCH_WINDOW, max_time + MATCH_WINDOW)
            )
            append_idempotently(
                pairs_table, _join_new_pairs(candidates_df, batch_id), batch_id
            )

    changes_df = read_changes(flight_changes, True).union(
        read_changes(hotel_changes, False)
    )
    bookings_df = deduplicate_inserts(
        changes_df, ["is_flight", "trip_id", "price", "at"]
    )
    return foreach_batch_sink(
        warehouse, NAME, bookings_df, match_batch, StructType.fromDDL(PAIR_SCHEMA)
    )


def _join_new_pairs(bookings_df: DataFrame, batch_id: int) -> DataFrame:
    """Join new flight bookings to all hotel bookings, and earlier ones to new hotel bookings.

    The range join is keyed on trip and two-day time bucket. Each hotel booking is replicated to
    both buckets that its match window overlaps, so only bookings close in time are compared.
    """
    event_time = F.col("at")
    is_new = F.col("batch_id") == batch_id
    booking = F.struct("change_id", "price", "at")
    flights_df = bookings_df.filter(F.col("is_flight")).select(
        "trip_id",
        floor_div(TIME_BUCKET_WIDTH, event_time).alias("slot"),
        is_new.alias("is_new_flight"),
        booking.alias("flight"),
    )
    hotels_df = (
        bookings_df.filter(~F.col("is_flight"))
        .withColumn(
            "slot",
            F.explode(
                F.array(
                    floor_div(TIME_BUCKET_WIDTH, event_time - MATCH_WINDOW),
                    floor_div(TIME_BUCKET_WIDTH, event_time + MATCH_WINDOW),
                )
            ),
        )
        .withColumn(
            "is_new_flight", F.explode(F.array_distinct(F.array(F.lit(True), ~is_new)))
        )
        .select(*_JOIN_KEYS, booking.alias("hotel"))
    )

    hot_flight_keys = detect_hot_keys(flights_df, _JOIN_KEYS)
    hot_hotel_keys = detect_hot_keys(hotels_df, _JOIN_KEYS)
    flights_df = flights_df.withColumn(
        "flight_salt", assign_salt(_JOIN_KEYS, hot_flight_keys, ["flight"])
    )
    flights_df = flights_df.withColumn(
        "hotel_salt", explode_salts(_JOIN_KEYS, hot_hotel_keys)
    )
    hotels_df = hotels_df.withColumn(
        "hotel_salt", assign_salt(_JOIN_KEYS, hot_hotel_keys, ["hotel"])
    )
    hotels_df = hotels_df.withColumn(
        "flight_salt", explode_salts(_JOIN_KEYS, hot_flight_keys)
    )
    return (
        flights_df.join(hotels_df, [*_JOIN_KEYS, "flight_salt", "hotel_salt"])
        .filter(F.abs(F.col("flight.at") - F.col("hotel.at")) <= MATCH_WINDOW)
        .select(
            F.col("flight.change_id").alias("flight_change_id"),
            F.col("hotel.change_id").alias("hotel_change_id"),
            "trip_id",
            F.col("flight.price").alias("flight_price"),
            F.col("hotel.price").alias("hotel_price"),
            (F.col("hotel.at") < F.col("flight.at")).alias("hotel_first"),
        )
    )
