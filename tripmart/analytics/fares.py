"""Fare analytics: price trends, comparisons, outliers and airline market share by route.

Bookings are aggregated first, so window partitions hold a few rows per month or per airline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripmart.functions.geo import great_circle_km, is_valid_coordinate
from tripmart.functions.measures import sum_or_zero
from tripmart.operators.lookup import lookup_join
from tripmart.operators.quantiles import exact_quantiles
from tripmart.sources.schemas import FLIGHT_BOOKINGS
from tripmart.storage.scratch import materialize

ROUTE_KEYS = ["airport_src", "airport_dst"]
ROUTE_CLASS_KEYS = [*ROUTE_KEYS, "travel_class"]


def airline_price_change(flights: DataFrame) -> DataFrame:
    """Compute each airline's monthly mean fare with month-over-month and year-over-year ratios."""
    month_window = Window.partitionBy("airline_id").orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def price_ratio(lag_months: int) -> Column:
        lag_window = month_window.rangeBetween(-lag_months, -lag_months)
        return F.col("avg_price") / F.max("avg_price").over(lag_window)

    return (
        _group_paid_flights_by_month(flights, "airline_id")
        .agg(F.count("*").alias("priced_bookings"), F.avg("price").alias("avg_price"))
        .withColumns({"month_ratio": price_ratio(1), "year_ratio": price_ratio(12)})
    )


def fare_index(flights: DataFrame) -> DataFrame:
    """Compute monthly revenue as a percentage of the same seats' cost at base-year prices.

    The base year is the earliest year. Comparing each route and class with itself prevents a mix
    shift toward more expensive routes or classes from looking like a price increase.
    """
    # Each route and class takes its base price from its own first year. That year is compared with
    # the base year after the monthly aggregation, which avoids a separate scan for the earliest year.
    year_window = Window.partitionBy(*ROUTE_CLASS_KEYS).orderBy("year")
    monthly_totals = (
        _group_paid_flights_by_month(flights, *ROUTE_CLASS_KEYS)
        .agg(F.count("*").alias("seats"), F.sum("price").alias("paid"))
        .withColumn(
            "mean", F.sum("paid").over(year_window) / F.sum("seats").over(year_window)
        )
        .withColumns(
            {
                "since": F.first("year").over(year_window),
                "base": F.first("mean").over(year_window),
            }
        )
        .groupBy("year", "month", "since")
        .agg(
            F.sum("seats").alias("seats"),
            F.sum("paid").alias("paid"),
            F.sum(F.col("seats") * F.col("base")).alias("at_base"),
        )
    )

    def when_matched(column: str) -> Column:
        return F.when(F.col("since") == F.col("base_year"), F.col(column))

    return (
        monthly_totals.withColumn(
            "base_year", F.min("since").over(Window.partitionBy())
        )
        .groupBy("year", "month")
        .agg(
            F.sum("seats").alias("priced_bookings"),
            sum_or_zero(when_matched("seats")).alias("matched_bookings"),
            (F.sum(when_matched("paid")) / F.sum(when_matched("at_base")) * 100).alias(
                "fare_index"
            ),
        )
    )


def fare_outliers(
    flights: DataFrame, iqr_multiplier: float = 3, min_bookings: int = 10
) -> DataFrame:
    """Return tickets more than `iqr_multiplier` IQRs outside their route and class's quartiles."""
    tickets = flights.select(*FLIGHT_BOOKINGS.key, *ROUTE_CLASS_KEYS, "price").dropna()
    quartiles = exact_quantiles(
        tickets,
        ROUTE_CLASS_KEYS,
        "price",
        {"lower_quartile": 0.25, "upper_quartile": 0.75},
    )
    eligible_quartiles = materialize(
        quartiles.filter(F.col("size") >= min_bookings).drop("size")
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = (q3 - q1) * iqr_multiplier
    is_outlier = ~F.col("price").between(q1 - margin, q3 + margin)
    return lookup_join(
        tickets, eligible_quartiles, ROUTE_CLASS_KEYS, "inner", is_outlier
    )


def top_airlines_by_route(
    flights: DataFrame, airlines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` airlines by bookings per route and year, with their market share."""
    market_keys = [*ROUTE_KEYS, "year"]
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("total_bookings"), "airline_id"
    )
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        flights.dropna(subset=[*ROUTE_KEYS, "departure_date"])
        .groupBy(*ROUTE_KEYS, F.year("departure_date").alias("year"), "airline_id")
        .agg(F.count("*").alias("total_bookings"))
        .join(airlines, "airline_id")
        .select(
            *market_keys,
            F.row_number().over(rank_window).alias("market_rank"),
            "airline_id",
            "airline_name",
            "total_bookings",
            (
                F.col("total_bookings") / F.sum("total_bookings").over(market_window)
            ).alias("share"),
        )
        .filter(F.col("market_rank") <= top_n)
    )


def fare_per_km(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute revenue per kilometre flown by airline and class.

    Distances are computed on the route aggregates rather than for each booking.
    """
    return (
        with_distance(
            flights.filter(
                (F.col("price") > 0) & (F.col("airport_src") != F.col("airport_dst"))
            )
            .groupBy("airline_id", *ROUTE_CLASS_KEYS)
            .agg(F.count("*").alias("seats"), F.sum("price").alias("paid")),
            airports,
        )
        .filter(F.col("km").isNotNull())
        .groupBy("airline_id", "travel_class")
        .agg(
            F.sum("seats").alias("total_bookings"),
            F.sum("paid").alias("total_revenue"),
            F.sum(F.col("seats") * F.col("km")).alias("total_km"),
        )
        .withColumn("fare_per_km", F.try_divide("total_revenue", "total_km"))
    )


def with_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `km`, which is null unless both airports are known and have valid coordinates."""
    coordinates = airports.filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    ).select("airport_id", F.struct("latitude", "longitude"))
    joined = routes
    for join_key in ROUTE_KEYS:
        joined = lookup_join(
            joined,
            coordinates.toDF(join_key, f"{join_key}_place"),
            join_key,
            keys_from=routes,
        )
    distance_km = great_circle_km(
        F.col("airport_src_place"), F.col("airport_dst_place")
    )
    return joined.select(*routes.columns, distance_km.alias("km"))


def _group_paid_flights_by_month(flights: DataFrame, *by: str) -> GroupedData:
    day = F.col("departure_date")
    return (
        flights.filter(F.col("price") > 0)
        .dropna(subset=[*by, "departure_date"])
        .groupBy(*by, F.year(day).alias("year"), F.month(day).alias("month"))
    )
