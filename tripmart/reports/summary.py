"""Summary reports: key insights and a preview of the customer history."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import month_from_key, year_from_key
from tripmart.functions.measures import mean_price, booking_metrics
from tripmart.plans.star import Star
from tripmart.reports import leaders
from tripmart.storage.scratch import materialize


def key_insights(star: Star) -> DataFrame:
    """Summarize the top airline, route and hotel, travel classes, and min and max price months.

    `amount` is total revenue for the hotel row and average price for all other rows.
    """
    by_airline, by_route, by_class, by_month = _aggregate_flights(star)
    null_detail = F.lit(None).cast("string")
    insights = [
        leaders.top_airlines_from_totals(by_airline, star, 1).select(
            F.lit("top_airline"),
            "airline_name",
            "country",
            "total_bookings",
            "avg_price",
        ),
        leaders.top_routes_from_totals(by_route, star, 1).select(
            F.lit("top_route"),
            "source_city",
            "destination_city",
            "total_flights",
            "avg_price",
        ),
        leaders.top_hotels(star, 1).select(
            F.lit("top_hotel"), "hotel_name", "city", "total_bookings", "total_revenue"
        ),
        by_class.select(
            F.lit("travel_class"),
            "travel_class",
            null_detail,
            "total_bookings",
            mean_price(),
        ),
        _extreme_months(by_month).select(
            "insight", "month", null_detail, "total_bookings", "avg_ticket_price"
        ),
    ]
    return reduce(DataFrame.union, insights).toDF(
        "insight", "subject", "detail", "total_bookings", "amount"
    )


def customer_versions(star: Star, count: int = 10) -> DataFrame:
    """Return the first `count` rows of the customer dimension, to spot-check its SCD2 history."""
    return (
        star["dim_customer"]
        .drop("customer_gender", "customer_birth_date", "customer_phone_number")
        .orderBy("customer_id", "effective_date")
        .limit(count)
    )


def _aggregate_flights(star: Star) -> list[DataFrame]:
    """Aggregate flight bookings separately by airline, route, class and month in a single scan."""
    grouping_sets = [
        ["airline_key"],
        list(leaders.ROUTE_KEYS),
        ["travel_class"],
        ["year", "month"],
    ]
    date_key = F.col("departure_date_key")
    totals = materialize(
        star["fct_flight_bookings"]
        .withColumns(
            {"year": year_from_key(date_key), "month": month_from_key(date_key)}
        )
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .agg(
            *booking_metrics(),
            *[(F.grouping(key) == 0).alias(f"by_{key}") for key, *_ in grouping_sets],
        )
    )
    return [totals.filter(f"by_{key}") for key, *_ in grouping_sets]


def _extreme_months(monthly_totals: DataFrame) -> DataFrame:
    price = F.col("avg_ticket_price")

    def select_month_by_min(insight: str, sort_key: Column) -> Column:
        insight_struct = F.struct(
            F.lit(insight).alias("insight"),
            F.format_string("%04d-%02d", "year", "month").alias("month"),
            "total_bookings",
            price,
        )
        return F.min_by(insight_struct, F.struct(sort_key, "year", "month"))

    extremes = F.array(
        select_month_by_min("cheapest_month", price),
        select_month_by_min("dearest_month", -price),
    )
    monthly_prices = monthly_totals.select(
        "year", "month", "total_bookings", mean_price("avg_ticket_price")
    )
    return (
        monthly_prices.dropna()
        .agg(F.array_compact(extremes).alias("found"))
        .select(F.inline("found"))
    )
