"""Analytics jobs that read from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import (
    customers,
    demand,
    estimates,
    fares,
    network,
    pace,
    rebookings,
    trips,
)
from tripmart.sources.parquet import read_table, read_tables

FLIGHTS = "flight_bookings"
STAYS = "hotel_bookings"
FLIGHT_CHANGES = "flight_booking_changes"
STAY_CHANGES = "hotel_booking_changes"


def customer_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate bookings and revenue by customer country, gender and age band."""
    return customers.segment_revenue(
        *read_tables(spark, source_dir, FLIGHTS, STAYS, "customers")
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all customers by their total spend on flights and hotels."""
    return customers.lifetime_value(
        *read_tables(spark, source_dir, FLIGHTS, STAYS, "customers")
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first travel month."""
    return customers.cohort_retention(*read_tables(spark, source_dir, FLIGHTS, STAYS))


def trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per trip with its flights, hotel stay, date range and total price."""
    return trips.summarize_trips(*read_tables(spark, source_dir, FLIGHTS, STAYS))


def flight_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate transfers and layover times per airport."""
    return trips.connections_by_airport(read_table(spark, source_dir, FLIGHTS))


def origin_destination_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate demand and revenue by true origin and final destination across connections."""
    return trips.journey_demand(read_table(spark, source_dir, FLIGHTS))


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily on-the-books booking counts for each travel month."""
    tables = read_tables(
        spark, source_dir, FLIGHTS, STAYS, FLIGHT_CHANGES, STAY_CHANGES
    )
    return pace.booking_pace(*tables)


def daily_volume_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled daily series with moving average volume and price, and YTD revenue."""
    return demand.volume_trend(*read_tables(spark, source_dir, FLIGHTS, STAYS))


def weekday_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate volume and price by month of year and day of week."""
    return demand.weekday_seasonality(*read_tables(spark, source_dir, FLIGHTS, STAYS))


def revenue_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up bookings and revenue by month, quarter, year and grand total."""
    return demand.calendar_rollup(*read_tables(spark, source_dir, FLIGHTS, STAYS))


def airport_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily departing and arriving seats per airport."""
    return demand.airport_traffic(*read_tables(spark, source_dir, FLIGHTS, "airports"))


def hotel_nightly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute occupied rooms and earned revenue per city and night."""
    return demand.nightly_occupancy(*read_tables(spark, source_dir, STAYS, "hotel"))


def airline_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each airline's monthly mean fare with month-over-month and year-over-year ratios."""
    return fares.airline_price_change(read_table(spark, source_dir, FLIGHTS))


def fare_index_like_for_like(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a monthly fare index that controls for shifts in route and class mix."""
    return fares.fare_index(read_table(spark, source_dir, FLIGHTS))


def route_fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tickets whose price is an outlier for their route and class."""
    return fares.fare_outliers(read_table(spark, source_dir, FLIGHTS))


def route_airline_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three airlines per route and year, with their share of bookings."""
    return fares.top_airlines_by_route(
        *read_tables(spark, source_dir, FLIGHTS, "airlines")
    )


def airline_fare_per_km(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fare per kilometre flown by airline and class."""
    return fares.fare_per_km(*read_tables(spark, source_dir, FLIGHTS, "airports"))


def ticket_price_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ticket sales and prices by lead time in weeks before departure."""
    return rebookings.price_by_lead_time(read_table(spark, source_dir, FLIGHT_CHANGES))


def airline_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the seat cancellation rate and lost revenue per airline and month."""
    return rebookings.cancellation_rates(
        *read_tables(spark, source_dir, FLIGHTS, FLIGHT_CHANGES)
    )


def daily_volume_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the days whose bookings or revenue have changed since the initial load."""
    tables = read_tables(
        spark, source_dir, FLIGHTS, STAYS, FLIGHT_CHANGES, STAY_CHANGES
    )
    return rebookings.restated_days(*tables)


def airport_hub_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score airports as hubs using PageRank over the graph of booked flights."""
    return network.hub_rank(*read_tables(spark, source_dir, FLIGHTS, "airports"))


def route_cheapest_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the lowest total fare and the fewest flights for each pair of connected airports."""
    return network.cheapest_paths(*read_tables(spark, source_dir, FLIGHTS, "airports"))


def approx_airline_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per airline and year."""
    return estimates.estimate_airline_customers(read_table(spark, source_dir, FLIGHTS))


def approx_rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active customers."""
    return estimates.estimate_active_customers(
        *read_tables(spark, source_dir, FLIGHTS, STAYS)
    )


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ticket prices per month and class."""
    return estimates.estimate_price_quantiles(read_table(spark, source_dir, FLIGHTS))


def approx_frequent_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the airport pairs that carry at least 0.1% of all seats."""
    return estimates.frequent_routes(read_table(spark, source_dir, FLIGHTS))
