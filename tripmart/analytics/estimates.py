"""Estimates from small, mergeable sketches for metrics that can't be summed from the daily fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.plans.bookings import union_bookings

# HyperLogLog sketches of 2^14 buckets have a standard error of 0.8% and take at most 8 KB.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000


def estimate_airline_customers(flights: DataFrame) -> DataFrame:
    """Return exact booking counts and approximate distinct customers per airline and year."""
    return (
        flights.dropna(subset=["airline_id", "departure_date"])
        .groupBy("airline_id", F.year("departure_date").alias("year"))
        .agg(
            F.count("*").alias("total_bookings"),
            F.hll_sketch_estimate(_customer_sketch()).alias("approx_customers"),
        )
    )


def estimate_active_customers(
    flights: DataFrame, hotels: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct customers for each date and for the `window_days` days ending on it.

    Bookings are aggregated into one HyperLogLog sketch per day. The daily sketches, rather than
    the bookings, are then replicated to every rolling window that contains them and merged.
    """
    is_current_day = F.col("days_later") == 0
    return (
        union_bookings(flights, hotels, "customer_id")
        .dropna()
        .groupBy("full_date")
        .agg(F.count("*").alias("bookings"), _customer_sketch().alias("sketch"))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("full_date", "days_later").alias("full_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("bookings"))).alias("total_bookings"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "approx_customers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"approx_customers_{window_days}d"
            ),
        )
        .filter(F.col("total_bookings").isNotNull())
    )


def estimate_price_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ticket prices per month and class."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    day = F.col("departure_date")
    quantiles = F.percentile_approx(
        "price", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        flights.dropna(subset=["departure_date", "price"])
        .groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "travel_class")
        .agg(
            F.count("*").alias("priced_bookings"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def frequent_routes(flights: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the airport pairs that carry at least `1 / share_denominator` of all seats.

    Route cardinality is low enough for map-side aggregation to reduce the shuffle as well as a
    sketch would, so the counts are exact at no extra cost.
    """
    route_counts = (
        flights.dropna(subset=["airport_src", "airport_dst"])
        .groupBy("airport_src", "airport_dst")
        .agg(F.count("*").alias("approx_bookings"))
    )
    total_seats = route_counts.agg(F.sum("approx_bookings")).scalar()
    return route_counts.filter(
        F.col("approx_bookings") * share_denominator >= total_seats
    )


def _customer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K)
