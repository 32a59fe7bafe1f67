"""Booking pace: cumulative daily booking totals for each travel month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import (
    BOOKING_METRIC_COLUMNS,
    sum_booking_metrics,
    mean_price,
)
from tripmart.operators.changes import (
    BATCH,
    revisions,
    get_effective_revisions,
    as_initial_revisions,
)
from tripmart.plans.bookings import (
    BOOKING_KEY,
    aggregate_daily_bookings,
    union_bookings_with_keys,
    compute_daily_deltas,
)

GROUP_KEYS = ["booking_type", "travel_month"]


def booking_pace(
    flights: DataFrame,
    hotels: DataFrame,
    flight_changes: DataFrame,
    hotel_changes: DataFrame,
) -> DataFrame:
    """Return bookings, net pickup, revenue and mean price per travel month as of each change date.

    Avoids building daily snapshots: each effective change becomes a delta that moves a booking
    between months, and the running sums of the deltas are added to the totals of the full load.
    """
    changes = union_bookings_with_keys(
        flight_changes, hotel_changes, "change_id", "change_type", "changed_at"
    )
    changes = changes.withColumn(BATCH, F.col("changed_at").cast("date"))
    effective_revisions = get_effective_revisions(
        as_initial_revisions(union_bookings_with_keys(flights, hotels)),
        revisions(changes),
        BOOKING_KEY,
    )

    # Both windows have at most one row per day in each partition. The full load is day 0.
    day_index = F.row_number().over(Window.orderBy(BATCH))
    change_days = changes.select(BATCH).distinct().withColumn("turn", day_index)
    running_window = Window.partitionBy(*GROUP_KEYS).orderBy("since")
    valid_until = F.coalesce(
        F.lead("since").over(running_window) - 1, change_days.agg(F.count("*")).scalar()
    )
    pickup = F.when(F.col("turn") == F.col("since"), F.col("pickup"))
    return (
        compute_daily_deltas(effective_revisions)
        .unionByName(
            aggregate_daily_bookings(flights, hotels), allowMissingColumns=True
        )
        .groupBy(
            BATCH, "booking_type", F.trunc("full_date", "month").alias("travel_month")
        )
        .agg(*sum_booking_metrics())
        .join(change_days, BATCH, "left")
        .withColumn("since", F.zeroifnull("turn"))
        .select(
            *GROUP_KEYS,
            "since",
            valid_until.alias("until"),
            F.col("total_bookings").alias("pickup"),
            *[
                F.sum(name).over(running_window).alias(name)
                for name in BOOKING_METRIC_COLUMNS
            ],
        )
        .filter(F.col("total_bookings") > 0)
        .withColumn("turn", F.explode(F.sequence("since", "until")))
        .join(change_days, "turn")
        .select(
            F.col(BATCH).alias("as_of_date"),
            *GROUP_KEYS,
            "total_bookings",
            F.zeroifnull(pickup).alias("net_pickup"),
            F.when(F.col("priced_bookings") > 0, F.col("total_revenue")).alias(
                "total_revenue"
            ),
            mean_price(),
        )
    )
