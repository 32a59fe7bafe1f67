"""Airport recommendations based on popularity among customers with the same home airport.

There is no pairwise comparison of customers. Each collected array holds an airport at most once,
so its size is bounded by the airport table, however much a customer travels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup_join
from tripmart.storage.scratch import materialize


def recommend(
    flights: DataFrame, airports: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Return up to `top_k` ranked airports that each customer hadn't visited before `cutoff`.

    A customer's home is their most frequent departure airport. Candidates are ranked by the number
    of visitors who share that home, falling back to overall popularity for any remaining slots.
    """
    profiles = materialize(
        _build_traveller_profiles(
            flights.filter(F.col("departure_date") < cutoff), airports
        )
    )
    visitor_counts = materialize(
        profiles.select("home", F.explode("visited").alias("airport_id"))
        .groupBy("home", "airport_id")
        .agg(F.count("*").alias("visitors"))
    )
    home_rankings = visitor_counts.groupBy("home").agg(
        _airports_by_popularity().alias("favourites")
    )
    global_ranking = (
        visitor_counts.groupBy("airport_id")
        .agg(F.sum("visitors").alias("visitors"))
        .agg(_airports_by_popularity())
        .scalar()
    )

    # Take extra candidates so that enough remain after visited airports are excluded.
    limit = F.size("visited") + top_k
    candidates = F.concat(
        F.slice("favourites", 1, limit), F.slice(global_ranking, 1, limit)
    )
    recommendations = F.slice(F.array_except(candidates, "visited"), 1, top_k)
    return (
        lookup_join(profiles, home_rankings, "home", "inner")
        .select("customer_id", recommendations.alias("best"))
        .select("customer_id", F.posexplode("best").alias("position", "airport_id"))
        .select("customer_id", (F.col("position") + 1).alias("pick_rank"), "airport_id")
    )


def _build_traveller_profiles(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each customer's `home` and `visited` airports, ignoring any not in `airports`."""
    return (
        flights.filter(F.col("customer_id").isNotNull())
        .select(
            "customer_id",
            F.posexplode(F.array("airport_src", "airport_dst")).alias(
                "arrives", "airport_id"
            ),
        )
        .groupBy("customer_id", "airport_id")
        .agg(
            F.sum(1 - F.col("arrives")).alias("departures"),
            F.count("*").alias("visits"),
        )
        .join(airports.select("airport_id"), "airport_id")
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("departures", "visits", "airport_id")).airport_id.alias(
                "home"
            ),
            F.collect_list("airport_id").alias("visited"),
        )
    )


def _airports_by_popularity() -> Column:
    return F.sort_array(
        F.collect_list(F.struct(-F.col("visitors"), "airport_id"))
    ).airport_id
