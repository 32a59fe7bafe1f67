"""Change feed analytics: booking lead times, cancellations and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_or_zero
from tripmart.operators.changes import (
    IS_DELETED,
    apply_changes,
    upsert_revisions,
    revisions,
    as_initial_revisions,
)
from tripmart.plans.bookings import union_bookings
from tripmart.sources.schemas import FLIGHT_BOOKINGS, HOTEL_BOOKINGS


def price_by_lead_time(flight_changes: DataFrame) -> DataFrame:
    """Return new ticket counts and mean prices by travel class and whole weeks until departure.

    Tickets inserted after their departure date are grouped under `weeks_ahead` = -1.
    """
    days_ahead = F.datediff("departure_date", F.col("changed_at").cast("date"))
    weeks_ahead = F.greatest(F.floor(days_ahead / 7), F.lit(-1)).cast("int")
    is_sale = (F.col("change_type") == "insert") & (F.col("price") > 0)
    return (
        flight_changes.filter(is_sale & F.col("departure_date").isNotNull())
        .select("change_id", "travel_class", weeks_ahead.alias("weeks_ahead"), "price")
        .distinct()
        .groupBy("travel_class", "weeks_ahead")
        .agg(F.count("*").alias("total_bookings"), F.avg("price").alias("avg_price"))
    )


def cancellation_rates(flights: DataFrame, flight_changes: DataFrame) -> DataFrame:
    """Return the cancellation rate of all seats ever booked, by airline and departure month.

    Each booking is counted once, using its latest values. Reinstated bookings count as active.
    """
    key = FLIGHT_BOOKINGS.key
    departure_date = F.col("departure_date")
    initial_revisions = as_initial_revisions(
        flights.select(*key, "airline_id", departure_date, "price")
    )
    return (
        upsert_revisions(initial_revisions, revisions(flight_changes), key)
        .dropna(subset=["airline_id", "departure_date"])
        .groupBy(
            "airline_id",
            F.year(departure_date).alias("year"),
            F.month(departure_date).alias("month"),
        )
        .agg(
            F.count("*").alias("total_bookings"),
            F.count_if(IS_DELETED).alias("cancelled_bookings"),
            sum_or_zero(F.when(F.col(IS_DELETED), F.col("price"))).alias(
                "cancelled_revenue"
            ),
        )
        .withColumn(
            "cancellation_rate", F.col("cancelled_bookings") / F.col("total_bookings")
        )
    )


def restated_days(
    flights: DataFrame,
    hotels: DataFrame,
    flight_changes: DataFrame,
    hotel_changes: DataFrame,
) -> DataFrame:
    """Return before/after totals for days whose bookings or revenue changed since the full load.

    Changes can affect dates years in the past, so this shows where earlier reports are stale.
    """
    flights = flights.select(*FLIGHT_BOOKINGS.key, "departure_date", "price")
    hotels = hotels.select(*HOTEL_BOOKINGS.key, "check_in_date", "price")
    current_flights = apply_changes(flights, flight_changes, FLIGHT_BOOKINGS.key)
    current_hotels = apply_changes(hotels, hotel_changes, HOTEL_BOOKINGS.key)
    before = union_bookings(flights, hotels, "price").withColumn(
        "state", F.lit("before")
    )
    after = union_bookings(current_flights, current_hotels, "price").withColumn(
        "state", F.lit("after")
    )

    state_filters = {state: F.col("state") == state for state in ("before", "after")}
    price = F.col("price")
    return (
        before.unionByName(after)
        .groupBy("full_date", "booking_type")
        .agg(
            *[
                F.count_if(cond).alias(f"bookings_{state}")
                for state, cond in state_filters.items()
            ],
            *[
                sum_or_zero(F.when(cond, price)).alias(f"revenue_{s}")
                for s, cond in state_filters.items()
            ],
        )
        .filter("bookings_before != bookings_after OR revenue_before != revenue_after")
    )
