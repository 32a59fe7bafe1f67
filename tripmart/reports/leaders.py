"""Top-N reports for airlines, hotels and routes.

Facts are pre-aggregated by dimension key to reduce the input to the dimension joins. Ties are
broken by the grouping columns, so every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_booking_metrics, mean_price, booking_metrics
from tripmart.plans.star import Star

ROUTE_KEYS = ("airport_src_key", "airport_dst_key")


def top_airlines(star: Star, count: int = 10) -> DataFrame:
    """Return the top airlines by booking count, combining IDs with the same name and country."""
    totals_by_key = (
        star["fct_flight_bookings"].groupBy("airline_key").agg(*booking_metrics())
    )
    return top_airlines_from_totals(totals_by_key, star, count)


def top_airlines_from_totals(
    totals_by_key: DataFrame, star: Star, count: int
) -> DataFrame:
    """Compute `top_airlines` from metrics pre-aggregated by airline key."""
    airline_cols = ["airline_name", "country"]
    totals = (
        totals_by_key.join(star["dim_airline"], "airline_key")
        .groupBy(*airline_cols)
        .agg(*sum_booking_metrics())
        .select(*airline_cols, "total_bookings", mean_price())
    )
    return _top_n(totals, "total_bookings", airline_cols, count)


def top_hotels(star: Star, count: int = 10) -> DataFrame:
    """Return the top hotels by revenue, grouping listings by name, city, country and score."""
    hotel_cols = ["hotel_name", "city", "country", "hotel_score"]
    totals = (
        star["fct_hotel_bookings"]
        .groupBy("hotel_key")
        .agg(
            *booking_metrics(),
            F.sum("stay_duration_days").alias("nights"),
            F.count("stay_duration_days").alias("stays"),
        )
        .join(star["dim_hotel"], "hotel_key")
        .groupBy(*hotel_cols)
        .agg(
            *sum_booking_metrics(),
            F.try_divide(F.sum("nights"), F.sum("stays")).alias("avg_stay_days"),
        )
        .drop("priced_bookings")
    )
    return _top_n(totals, "total_revenue", hotel_cols, count)


def top_routes(star: Star, count: int = 10) -> DataFrame:
    """Return the top city pairs by booked seats. Each direction is a separate route."""
    flights = star["fct_flight_bookings"]
    return top_routes_from_totals(
        flights.groupBy(*ROUTE_KEYS).agg(*booking_metrics()), star, count
    )


def top_routes_from_totals(
    totals_by_key: DataFrame, star: Star, count: int
) -> DataFrame:
    """Compute `top_routes` from metrics pre-aggregated by source and destination airport key."""
    route_cols = ["source_city", "destination_city"]
    cities = star["dim_airport"].select("airport_key", "city")
    totals = (
        totals_by_key.join(
            cities.toDF("airport_src_key", "source_city"), "airport_src_key"
        )
        .join(cities.toDF("airport_dst_key", "destination_city"), "airport_dst_key")
        .groupBy(*route_cols)
        .agg(*sum_booking_metrics())
        .select(
            *route_cols, F.col("total_bookings").alias("total_flights"), mean_price()
        )
    )
    return _top_n(totals, "total_flights", route_cols, count)


def _top_n(
    totals: DataFrame, metric_col: str, tiebreak_cols: list[str], count: int
) -> DataFrame:
    return totals.orderBy(
        F.desc_nulls_last(metric_col), *map(F.asc_nulls_last, tiebreak_cols)
    ).limit(count)
