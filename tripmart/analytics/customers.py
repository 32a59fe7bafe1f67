"""Customer analytics: segment revenue, lifetime value and cohort retention.

Bookings are always aggregated per customer before any join or window, so a hot key, such as an
agency with a third of all bookings, does not skew those stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import month_index
from tripmart.functions.measures import sum_booking_metrics, mean_price, booking_metrics
from tripmart.operators.lookup import lookup_join
from tripmart.operators.ranges import with_exclusive_prefix_sum
from tripmart.plans.bookings import union_bookings
from tripmart.storage.scratch import materialize

MAX_AGE = 119


def segment_revenue(
    flights: DataFrame, hotels: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate bookings, customers and revenue by booking type, country, gender and age band.

    Age bands span ten years and use the customer's age in the year of travel.
    """
    age = F.col("year") - F.year("customer_birth_date")
    segment_cols = ["booking_type", "customer_country", "customer_gender", "age_band"]
    return (
        union_bookings(flights, hotels, "customer_id", "price")
        .groupBy("customer_id", "booking_type", F.year("full_date").alias("year"))
        .agg(*booking_metrics())
        .join(customers, "customer_id")
        .withColumn("age_band", F.when(age.between(0, MAX_AGE), age - age % 10))
        .groupBy(*segment_cols)
        .agg(
            *sum_booking_metrics(),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
        .select(
            *segment_cols,
            "total_bookings",
            "distinct_customers",
            "total_revenue",
            mean_price(),
        )
    )


def lifetime_value(
    flights: DataFrame, hotels: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute bookings, trips, total spend and spend rank per customer; ties share a rank."""
    is_flight = F.col("booking_type") == "flight"
    activity = (
        union_bookings(flights, hotels, "customer_id", "trip_id", "price")
        .groupBy("customer_id")
        .agg(
            F.count_if(is_flight).alias("flight_rows"),
            F.count_if(~is_flight).alias("hotel_rows"),
            F.count_distinct("trip_id").alias("trips"),
            F.sum("price").alias("total_spend"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    customer_totals = materialize(
        customers.select("customer_id")
        .join(activity, "customer_id", "left")
        .fillna(0, ["flight_rows", "hotel_rows", "trips", "total_spend"])
    )

    # Rank distinct spend values rather than customers, since many customers can tie, especially at 0.
    spend_counts = (
        customer_totals.groupBy("total_spend")
        .count()
        .withColumn("place", -F.col("total_spend"))
    )
    spend_ranks = with_exclusive_prefix_sum(
        materialize(spend_counts), "ahead", "count", ["place"]
    ).select("total_spend", (F.col("ahead") + 1).alias("spend_rank"))
    return lookup_join(customer_totals, spend_ranks, "total_spend")


def cohort_retention(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first travel month."""
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        union_bookings(flights, hotels, "customer_id")
        .dropna()
        .select("customer_id", F.trunc("full_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
