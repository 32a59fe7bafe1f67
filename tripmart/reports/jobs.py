"""Report jobs that run directly on a directory of Parquet exports, without building a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import history
from tripmart.plans import dimensions
from tripmart.plans.snapshot import read_observations
from tripmart.plans.source_star import SourceStar
from tripmart.reports import leaders, prices, summary, volume
from tripmart.storage.scratch import materialize


def report_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily bookings, revenue and average price for flights and hotels."""
    return volume.daily_volume(SourceStar(spark, source_dir))


def report_daily_volume_first20(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest 20 rows of the daily volume report."""
    return volume.earliest_daily_volume(SourceStar(spark, source_dir))


def report_monthly_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average ticket price by month."""
    return prices.monthly_ticket_price(SourceStar(spark, source_dir))


def report_monthly_airline_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average ticket price by month and airline."""
    return prices.monthly_airline_price(SourceStar(spark, source_dir))


def report_monthly_hotel_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average hotel price per stay and per night, by month."""
    return prices.monthly_hotel_price(SourceStar(spark, source_dir))


def report_travel_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the flight booking count and average, min and max price by travel class."""
    return prices.travel_classes(SourceStar(spark, source_dir))


def report_top_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 airlines by booking count."""
    return leaders.top_airlines(SourceStar(spark, source_dir))


def report_top_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 hotels by revenue."""
    return leaders.top_hotels(SourceStar(spark, source_dir))


def report_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 city-to-city routes by booked seats."""
    return leaders.top_routes(SourceStar(spark, source_dir))


def report_key_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the top airline, hotel and route, travel classes, and min and max price months."""
    return summary.key_insights(SourceStar(spark, source_dir))


def report_customer_versions(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the first `count` customer versions, to verify that SCD2 history is retained."""
    # Surrogate keys are assigned in ID order and every customer has a version, so only the first
    # `count` customers can appear in the result. Filter early to avoid sorting and numbering the rest.
    observations = read_observations(spark, source_dir)
    first_customers = (
        observations.select("customer_id")
        .distinct()
        .orderBy("customer_id")
        .limit(count)
    )
    versions = history.build_scd2_versions(
        observations.join(first_customers, "customer_id"), ["customer_id"]
    )
    dimension = dimensions.dim_customer(materialize(versions))
    return summary.customer_versions({"dim_customer": dimension}, count)
