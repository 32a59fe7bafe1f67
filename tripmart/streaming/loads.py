"""Streaming loads for warehouse tables. All are idempotent when a micro-batch is retried."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tripmart.operators.changes import revisions
from tripmart.plans.bookings import compute_daily_metrics, aggregate_daily_bookings
from tripmart.plans.facts import with_flight_keys
from tripmart.plans.snapshot import Snapshot, observations_after
from tripmart.plans.staging import open_staged_table
from tripmart.plans.star import Star
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources.schemas import FLIGHT_BOOKINGS
from tripmart.streaming.repeats import deduplicate_inserts
from tripmart.streaming.sinks import append_sink, overwrite_sink
from tripmart.streaming.stream import Feed, StreamingJob

SOLD_SEAT_COLUMNS = (
    *FLIGHT_BOOKINGS.key,
    "customer_id",
    "airline_key",
    "aircraft_key",
    "airport_src_key",
    "airport_dst_key",
    "departure_date_key",
    "travel_class",
    "price",
)


def daily_totals(warehouse: Warehouse, flights: Feed, hotels: Feed) -> StreamingJob:
    """Aggregate bookings, revenue and average price by day and type. State is two rows per day."""
    job_name = "daily_bookings"
    return overwrite_sink(
        warehouse,
        job_name,
        compute_daily_metrics(
            aggregate_daily_bookings(flights(job_name), hotels(job_name))
        ),
    )


def booking_upserts(warehouse: Warehouse, changes: Feed, table: str) -> StreamingJob:
    """Merge a CDC feed into a staged bookings table. Events may arrive in any order."""
    staged_table = open_staged_table(warehouse, table)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        staged_table.merge(revisions(batch_df))

    writer = changes(table).writeStream.foreachBatch(merge_batch)
    return StreamingJob(writer, warehouse.stream(table), staged_table.read)


def customer_history(warehouse: Warehouse, extracts: Feed) -> StreamingJob:
    """Update the SCD Type 2 history. Extracts must arrive in order, but may span micro-batches."""
    job_name = "customer_history"
    snapshot = Snapshot(warehouse)
    last_run = snapshot.last_run()

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshot.merge_sightings(observations_after(batch_df, last_run))

    writer = extracts(job_name).writeStream.foreachBatch(merge_batch)
    return StreamingJob(writer, warehouse.stream(job_name), snapshot.read)


def sold_seats(
    warehouse: Warehouse, changes: Feed, star: Star | None = None
) -> StreamingJob:
    """Load an append-only fact table of newly booked seats with their dimension keys.

    Rebuilds reassign surrogate keys, so the first run copies the dimensions of `star` (by default
    the published star schema) to live tables of the same names. All fact rows reference the copies.
    """

    def pin_dimension(name: str) -> DataFrame:
        table = warehouse.live(name)
        return (
            table.latest() or table.replace((star or warehouse.star())[name])
        ).read()

    fact_name = "fct_sold_seats"
    dim_names = ("dim_airline", "dim_aircraft", "dim_airport")
    dimensions = run_concurrently(
        warehouse.spark, *[partial(pin_dimension, name) for name in dim_names]
    )
    enriched_df = with_flight_keys(changes(fact_name), *dimensions)
    return append_sink(
        warehouse, fact_name, deduplicate_inserts(enriched_df, SOLD_SEAT_COLUMNS)
    )
