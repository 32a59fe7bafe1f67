"""Demand analytics: time series of bookings, hotel occupancy and airport traffic.

Bookings are aggregated by day first, so each window partition holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import day_of_week, is_weekend
from tripmart.functions.measures import (
    BOOKING_METRIC_COLUMNS,
    sum_booking_metrics,
    mean_price,
    stay_nights,
    booking_metrics,
)
from tripmart.operators.lookup import lookup_join
from tripmart.plans.bookings import (
    union_bookings,
    aggregate_daily_bookings,
    explode_booking_types,
)


def daily_booking_series(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return booking metrics for every calendar day and booking type, filling gaps with zeros.

    A single scan computes both the metrics and the calendar's end date. Each date with bookings
    is then exploded to cover the empty dates that follow it.
    """
    day = F.col("full_date")
    last_day = F.col("last_day")
    bookings = union_bookings(
        flights.withColumn("ends", F.col("departure_date")),
        hotels.withColumn("ends", F.col("check_out_date")),
        "price",
        "ends",
    )
    metrics_by_type = F.map_from_entries(
        F.collect_list(F.struct("booking_type", F.struct(*BOOKING_METRIC_COLUMNS)))
    )
    day_metrics = F.when(
        F.col("day") == day, F.try_element_at("tallies", F.col("booking_type"))
    )
    return (
        bookings.groupBy("full_date", "booking_type")
        .agg(*booking_metrics(), F.max("ends").alias("ends"))
        .groupBy("full_date")
        .agg(metrics_by_type.alias("tallies"), F.max("ends").alias("ends"))
        .withColumn("last_day", F.max("ends").over(Window.partitionBy()))
        .filter(day <= last_day)
        .withColumn(
            "until", F.least(F.lead(day).over(Window.orderBy(day)) - 1, last_day)
        )
        .withColumn("day", F.explode(F.sequence(day, "until")))
        .select("*", explode_booking_types())
        .select(
            F.col("day").alias("full_date"),
            "booking_type",
            *[
                F.zeroifnull(day_metrics[name]).alias(name)
                for name in BOOKING_METRIC_COLUMNS
            ],
        )
    )


def volume_trend(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return daily bookings with 7-day average volume, 28-day average price and YTD revenue."""
    date_window = Window.partitionBy("booking_type").orderBy("full_date")
    window_7d = date_window.rowsBetween(-6, 0)
    window_28d = date_window.rowsBetween(-27, 0)
    ytd_window = Window.partitionBy("booking_type", F.year("full_date")).orderBy(
        "full_date"
    )
    revenue = F.sum("total_revenue")
    priced_bookings = F.sum("priced_bookings")
    return daily_booking_series(flights, hotels).select(
        "full_date",
        "booking_type",
        "total_bookings",
        F.avg("total_bookings").over(window_7d).alias("avg_bookings_7d"),
        F.try_divide(revenue.over(window_28d), priced_bookings.over(window_28d)).alias(
            "avg_price_28d"
        ),
        revenue.over(ytd_window).alias("revenue_ytd"),
    )


def weekday_seasonality(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate volume and price by month of year and day of week, across all years."""
    group_cols = ["booking_type", "month", "day_of_week", "is_weekend"]
    day = F.col("full_date")
    return (
        daily_booking_series(flights, hotels)
        .withColumns(
            {
                "month": F.month(day),
                "day_of_week": day_of_week(day),
                "is_weekend": is_weekend(day),
            }
        )
        .groupBy(*group_cols)
        .agg(F.count("*").alias("calendar_days"), *sum_booking_metrics())
        .withColumn(
            "bookings_per_day", F.col("total_bookings") / F.col("calendar_days")
        )
        .select(
            *group_cols,
            "calendar_days",
            "total_bookings",
            "bookings_per_day",
            mean_price(),
        )
    )


def calendar_rollup(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Roll up bookings and revenue by month, quarter, year and grand total.

    Each level is reported per booking type and for both types combined ('all').
    """
    period_cols = ["year", "quarter", "month"]
    rollup_levels = [period_cols[:depth] for depth in range(len(period_cols) + 1)]
    period_level = F.coalesce(
        *[F.when(F.col(name).isNotNull(), name) for name in reversed(period_cols)],
        F.lit("total"),
    )
    day = F.col("full_date")
    return (
        aggregate_daily_bookings(flights, hotels)
        .filter(day.isNotNull())
        .withColumns(
            {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day)}
        )
        .groupingSets(
            rollup_levels + [["booking_type", *level] for level in rollup_levels],
            "booking_type",
            *period_cols,
        )
        .agg(*sum_booking_metrics())
        .select(
            F.coalesce("booking_type", F.lit("all")).alias("booking_type"),
            period_level.alias("period_level"),
            *period_cols,
            "total_bookings",
            "total_revenue",
            mean_price(),
        )
    )


def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count departing and arriving seats per known airport and day."""
    departing_seats = F.sum(1 - F.col("arrives"))
    arriving_seats = F.sum("arrives")
    return (
        flights.filter(F.col("departure_date").isNotNull())
        .select(
            F.posexplode(F.array("airport_src", "airport_dst")).alias(
                "arrives", "airport_id"
            ),
            F.col("departure_date").alias("full_date"),
        )
        .groupBy("airport_id", "full_date")
        .agg(
            departing_seats.alias("departing_seats"),
            arriving_seats.alias("arriving_seats"),
        )
        .join(airports, "airport_id")
        .select("airport_id", "full_date", "city", "departing_seats", "arriving_seats")
        .withColumn("net_arrivals", F.col("arriving_seats") - F.col("departing_seats"))
    )


def nightly_occupancy(stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute occupied rooms and earned revenue per city and night.

    Rather than being exploded into nights, each stay contributes a positive delta at check-in and
    a negative delta at check-out to its city's running totals, so its cost is independent of its
    length. Nightly rates are decimals so that the two deltas cancel exactly.
    """
    nights, price = stay_nights(), F.col("price")
    nightly_rate = F.when(price > 0, price.cast("decimal(28,18)") / nights).otherwise(0)
    stays_with_city = lookup_join(
        stays.filter(nights > 0).drop("customer_id", "breakfast_included"),
        hotels.select("hotel_id", "country", "city"),
        "hotel_id",
        "inner",
    )
    daily_deltas = (
        stays_with_city.withColumn("rate", nightly_rate.cast("decimal(28,18)"))
        .select(
            "country",
            "city",
            "rate",
            F.stack(
                F.lit(2), "check_in_date", F.lit(1), "check_out_date", F.lit(-1)
            ).alias("day", "step"),
        )
        .groupBy("country", "city", "day")
        .agg(
            F.sum("step").alias("rooms"),
            F.sum(F.col("rate") * F.col("step").cast("tinyint")).alias("rate"),
        )
    )

    city_window = Window.partitionBy("country", "city").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "occupied_rooms": F.sum("rooms").over(city_window),
            "earned": F.sum("rate").over(city_window).cast("double"),
            "last_night": F.date_sub(F.lead("day").over(city_window), 1),
        }
    )
    return running_totals.filter(F.col("occupied_rooms") > 0).select(
        "country",
        "city",
        F.explode(F.sequence("day", "last_night")).alias("night_date"),
        "occupied_rooms",
        F.nullifzero("earned").alias("night_revenue"),
    )
