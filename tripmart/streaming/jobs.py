"""Entry points that backfill the streaming jobs from a folder of Parquet exports.

Checkpoints are stored in the warehouse at `warehouse_dir`, so rerunning a job with the same
directory resumes it and picks up new data in the export. If it is omitted, the job uses a new
temporary warehouse. `tripmart.streaming.live` continues from a backfill as new files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import dimensions
from tripmart.plans.snapshot import Snapshot
from tripmart.plans.staging import open_staged_table
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.parquet import FIRST_LOAD, read_table
from tripmart.streaming import loads, monitors, pairs
from tripmart.streaming.replay import replay

FLIGHT_CHANGES = "flight_booking_changes"
HOTEL_CHANGES = "hotel_booking_changes"
CDC_METADATA_COLUMNS = ("change_id", "change_type", "changed_at")


def stream_daily_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep daily volume, revenue and average price up to date as bookings stream in."""
    return replay(
        Warehouse(spark, warehouse_dir),
        source_dir,
        loads.daily_totals,
        tables=["flight_bookings", "hotel_bookings"],
        columns=["departure_date", "check_in_date", "price"],
    )


def stream_flight_fact_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append newly booked seats to a fact table as they arrive, with their dimension keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = {
        "dim_airline": dimensions.dim_airline(
            read_table(spark, source_dir, "airlines")
        ),
        "dim_aircraft": dimensions.dim_aircraft(
            read_table(spark, source_dir, "aircrafts")
        ),
        "dim_airport": dimensions.dim_airport(
            read_table(spark, source_dir, "airports")
        ),
    }
    return replay(
        warehouse, source_dir, loads.sold_seats, tables=[FLIGHT_CHANGES], star=star
    )


def stream_customer_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 customer history as extracts arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    Snapshot(warehouse).merge_run(
        read_table(spark, source_dir, "customers"), FIRST_LOAD
    )
    history_df = replay(
        warehouse, source_dir, loads.customer_history, tables=["customer_extracts"]
    )
    return history_df.drop("updated_at")


def stream_hotel_bookings_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert staged hotel bookings, handling late, duplicate and out-of-order CDC events."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = "hotel_bookings"
    open_staged_table(warehouse, table).start(read_table(spark, source_dir, table))
    return replay(
        warehouse, source_dir, loads.booking_upserts, [HOTEL_CHANGES], table=table
    )


def stream_hourly_booking_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count new, updated and cancelled flight bookings per hour, and track ingestion delay."""
    return replay(
        Warehouse(spark, warehouse_dir),
        source_dir,
        monitors.hourly_activity,
        tables=[FLIGHT_CHANGES],
        columns=[*CDC_METADATA_COLUMNS, "received_at"],
    )


def stream_airline_sliding_price(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each airline's average price of newly sold tickets over a 7-day sliding window."""
    return replay(
        Warehouse(spark, warehouse_dir),
        source_dir,
        monitors.sliding_airline_price,
        tables=[FLIGHT_CHANGES],
        columns=[*CDC_METADATA_COLUMNS, "airline_id", "price"],
    )


def stream_flight_hotel_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match new flight and hotel bookings for the same trip made within 24 hours of each other."""
    return replay(
        Warehouse(spark, warehouse_dir),
        source_dir,
        pairs.flight_hotel_pairs,
        tables=[FLIGHT_CHANGES, HOTEL_CHANGES],
        columns=[*CDC_METADATA_COLUMNS, "trip_id", "price"],
    )
