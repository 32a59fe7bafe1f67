"""Streaming jobs that monitor event volume and ticket prices in the flight booking CDC feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tripmart.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
)
from tripmart.plans.warehouse import Warehouse
from tripmart.streaming.repeats import deduplicate_inserts, deduplicate_changes
from tripmart.streaming.sinks import aggregate_sink
from tripmart.streaming.stream import Feed, StreamingJob


def hourly_activity(warehouse: Warehouse, changes: Feed) -> StreamingJob:
    """Compute total changes, changes over an hour late and maximum delay per hour and type."""
    job_name = "hourly_activity"
    delay_micros = epoch_micros("received_at") - epoch_micros("changed_at")
    metrics_df = deduplicate_changes(
        changes(job_name), ["change_type", "changed_at", "received_at"]
    ).select(
        F.window("changed_at", "1 hour").start.alias("hour_start"),
        "change_type",
        F.lit(1).cast("bigint").alias("total_changes"),
        (delay_micros > MICROS_PER_HOUR).cast("bigint").alias("late_changes"),
        floor_div(MICROS_PER_SECOND, delay_micros).alias("max_delay_seconds"),
    )
    measures = {
        "total_changes": F.sum,
        "late_changes": F.sum,
        "max_delay_seconds": F.max,
    }
    return aggregate_sink(
        warehouse, job_name, metrics_df, ["hour_start", "change_type"], measures
    )


def sliding_airline_price(warehouse: Warehouse, changes: Feed) -> StreamingJob:
    """Compute new bookings and average price per airline in 7-day windows from each midnight."""
    job_name = "sliding_airline_price"
    group_keys = ["airline_id", "window_start"]
    paid_df = changes(job_name).filter(
        F.col("airline_id").isNotNull() & (F.col("price") > 0)
    )
    sales_df = deduplicate_inserts(
        paid_df, ["airline_id", "changed_at", "price"]
    ).select(
        "airline_id",
        F.window("changed_at", "7 days", "1 day")
        .start.cast("date")
        .alias("window_start"),
        F.lit(1).cast("bigint").alias("total_bookings"),
        F.col("price").cast("bigint").alias("revenue"),
    )
    totals_job = aggregate_sink(
        warehouse,
        job_name,
        sales_df,
        group_keys,
        {"total_bookings": F.sum, "revenue": F.sum},
    )
    avg_price = (F.col("revenue") / F.col("total_bookings")).alias("avg_price")
    return replace(
        totals_job,
        read=lambda: totals_job.read().select(*group_keys, "total_bookings", avg_price),
    )
