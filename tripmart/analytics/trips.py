"""Trip summaries, flight connections and origin-destination demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import timetable
from tripmart.functions.measures import stay_nights, sum_or_zero
from tripmart.operators.ranges import distinct_with_successor, with_exclusive_prefix_sum
from tripmart.storage.scratch import materialize

SECONDS_PER_DAY = 86_400
MAX_LAYOVER_SECONDS = SECONDS_PER_DAY


def summarize_trips(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Summarize each trip's flights, stay, dates and revenue in one aggregation, without a join."""
    seats = flights.select(
        "trip_id",
        "flight_number",
        F.col("departure_date").alias("first_day"),
        F.col("departure_date").alias("last_day"),
        F.col("price").alias("fare"),
    )
    stays = hotels.select(
        "trip_id",
        F.least("check_in_date", "check_out_date").alias("first_day"),
        F.greatest("check_in_date", "check_out_date").alias("last_day"),
        F.col("price").alias("bill"),
        stay_nights().alias("nights"),
    )
    seat_count = F.count("flight_number")
    trip_kind = (
        F.when(seat_count == 0, "hotel_only")
        .when(seat_count == F.count("*"), "flight_only")
        .otherwise("flight_and_hotel")
    )
    return (
        seats.unionByName(stays, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            trip_kind.alias("trip_kind"),
            seat_count.alias("seats"),
            F.count_distinct("flight_number").alias("flights"),
            F.min("first_day").alias("start_date"),
            F.max("last_day").alias("end_date"),
            F.max("nights").alias("hotel_nights"),
            sum_or_zero("fare").alias("flight_revenue"),
            sum_or_zero("bill").alias("hotel_revenue"),
        )
        .withColumn("total_revenue", F.col("flight_revenue") + F.col("hotel_revenue"))
    )


def connections_by_airport(flights: DataFrame) -> DataFrame:
    """Return the connection count and mean layover for each airport.

    A leg connects to the trip's next leg if that leg departs from the arrival airport within a
    day and is not a return flight. Legs are range partitioned and a trip may span partitions, so
    even a heavily skewed trip id is distributed across many tasks.
    """
    avg_layover = (F.avg(_layover_seconds()) / 60).alias("avg_layover_minutes")
    return (
        distinct_with_successor(flights, _extract_legs, "onward")
        .filter(_is_connection())
        .groupBy(F.col("airport_dst").alias("airport_id"))
        .agg(F.count("*").alias("connections"), avg_layover)
    )


def journey_demand(flights: DataFrame) -> DataFrame:
    """Aggregate journeys, travellers and revenue by true origin and final destination.

    A journey is a sequence of connecting legs. Its id is the number of journeys that end before it
    in the global leg order, computed over range partitions as in `connections_by_airport`.
    """
    seats = _extract_legs(flights, "price")
    sort_columns = seats.drop("price").columns
    legs = seats.groupBy(*sort_columns).agg(
        F.count("*").alias("seats"), F.sum("price").alias("revenue")
    )
    legs = distinct_with_successor(materialize(legs), lambda df: df, "onward")
    legs = materialize(
        legs.withColumn("ends", F.when(_is_connection(), 0).otherwise(1)).drop("onward")
    )

    departure_seconds = _departure_seconds(F.struct(*sort_columns))
    leg = F.struct(departure_seconds.alias("departs"), *sort_columns, "seats")
    journey_minutes = (F.col("last.departs") - F.col("first.departs")) / 60 + F.col(
        "last.minutes"
    )
    return (
        with_exclusive_prefix_sum(legs, "journey", "ends", sort_columns)
        .groupBy("journey")
        .agg(
            F.min(leg).alias("first"),
            F.max(leg).alias("last"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy(
            F.col("first.airport_src").alias("origin_airport_id"),
            F.col("last.airport_dst").alias("destination_airport_id"),
        )
        .agg(
            F.count("*").alias("journeys"),
            F.count_if(F.col("first") == F.col("last")).alias("nonstop_journeys"),
            F.sum("first.seats").alias("travellers"),
            F.sum("revenue").alias("total_revenue"),
            F.avg(journey_minutes).alias("avg_journey_minutes"),
        )
    )


def _is_connection() -> Column:
    """Check whether a leg connects to the next leg, stored in the `onward` column."""
    next_leg = F.col("onward")
    return (
        (next_leg.trip_id == F.col("trip_id"))
        & (next_leg.airport_src == F.col("airport_dst"))
        & (next_leg.airport_dst != F.col("airport_src"))
        & _layover_seconds().between(0, MAX_LAYOVER_SECONDS)
    )


def _layover_seconds() -> Column:
    departure_seconds = _departure_seconds(F.struct("departure_date", "departure_time"))
    return (
        _departure_seconds(F.col("onward")) - departure_seconds - F.col("minutes") * 60
    )


def _departure_seconds(leg: Column) -> Column:
    midnight = F.unix_date(leg.departure_date).cast("bigint") * SECONDS_PER_DAY
    return midnight + timetable.seconds_of_day(leg.departure_time)


def _extract_legs(flights: DataFrame, *kept: str) -> DataFrame:
    """Return one leg per seat with a valid schedule; the columns sort each trip chronologically."""
    time = F.col("departure_time")
    duration = F.col("flight_duration")
    return (
        flights.dropna(subset=["departure_date", "airport_src", "airport_dst"])
        .filter(timetable.is_clock_time(time) & timetable.is_duration(duration))
        .select(
            "trip_id",
            "departure_date",
            time,
            "flight_number",
            "airport_src",
            "airport_dst",
            timetable.duration_minutes(duration).alias("minutes"),
            *kept,
        )
    )
