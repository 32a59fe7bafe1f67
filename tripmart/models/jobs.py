"""Jobs that fit a model on a directory of Parquet exports and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import (
    CUTOFF,
    daily_volume,
    destinations,
    hotel_attach,
    segments,
    ticket_price,
)
from tripmart.sources.parquet import read_table, read_tables

FLIGHTS = "flight_bookings"
STAYS = "hotel_bookings"


def ticket_price_model(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train the ticket price model and score bookings that depart on or after the cutoff."""
    flights, airports = read_tables(spark, source_dir, FLIGHTS, "airports")
    return ticket_price.score_holdout_bookings(flights, airports, cutoff)


def hotel_attach_model(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which flight trips starting on or after the cutoff will include a hotel booking."""
    return hotel_attach.score_holdout_trips(
        *read_tables(spark, source_dir, FLIGHTS, STAYS), cutoff
    )


def daily_volume_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily flight and hotel bookings, starting at the cutoff."""
    return daily_volume.forecast(
        *read_tables(spark, source_dir, FLIGHTS, STAYS), cutoff
    )


def daily_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days whose volume or price deviates from the trend, seasonal and weekday baseline."""
    return daily_volume.detect_anomalies(
        *read_tables(spark, source_dir, FLIGHTS, STAYS)
    )


def customer_behaviour_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into five segments by trip count, travel class and seats per trip."""
    return segments.segment_customers(read_table(spark, source_dir, FLIGHTS))


def destination_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five unvisited airports to each customer, based on similar customers' travel."""
    return destinations.recommend(
        *read_tables(spark, source_dir, FLIGHTS, "airports"), cutoff
    )
