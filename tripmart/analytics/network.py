"""Route graph analytics. A single aggregation reduces bookings to one edge per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.pagerank import page_rank
from tripmart.operators.paths import all_pairs_shortest_paths
from tripmart.storage.scratch import materialize


def hub_rank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's outgoing seats and PageRank, weighting routes by seat count."""
    edges = materialize(
        _aggregate_routes(flights, airports, F.count("*").alias("weight"))
    )
    outgoing_seats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("seats")
    )
    return (
        page_rank(airports.select(F.col("airport_id").alias("node")), edges)
        .join(outgoing_seats, "node", "left")
        .select("node", F.coalesce("seats", F.lit(0)), "score")
        .toDF("airport_id", "outgoing_seats", "hub_score")
    )


def cheapest_paths(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find the lowest total fare and the fewest flights for each pair of connected airports."""
    edges = _aggregate_routes(
        flights.filter(F.col("price") > 0), airports, F.min("price").alias("cost")
    )
    return all_pairs_shortest_paths(edges).toDF(
        "airport_src", "airport_dst", "cheapest_fare", "fewest_flights"
    )


def _aggregate_routes(
    flights: DataFrame, airports: DataFrame, measure: Column
) -> DataFrame:
    """Return `source`, `target` and `measure` for each booked pair of distinct, known airports."""
    airport_ids = airports.select("airport_id")
    return (
        flights.filter(F.col("airport_src") != F.col("airport_dst"))
        .groupBy(
            F.col("airport_src").alias("source"), F.col("airport_dst").alias("target")
        )
        .agg(measure)
        .join(airport_ids.toDF("target"), "target")
        .join(airport_ids.toDF("source"), "source")
    )
