"""Key integrity checks: duplicate primary keys and orphaned foreign keys.

Rows are aggregated by key before any join, so a hot key becomes a single row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_or_zero
from tripmart.operators.history import VALID_FROM
from tripmart.plans.bookings import union_bookings
from tripmart.sources.schemas import DECLARED_TABLES

# (booking table, foreign key column, referenced table)
FOREIGN_KEYS = (
    ("flight_bookings", "customer_id", "customers"),
    ("flight_bookings", "airline_id", "airlines"),
    ("flight_bookings", "aircraft_id", "aircrafts"),
    ("flight_bookings", "airport_src", "airports"),
    ("flight_bookings", "airport_dst", "airports"),
    ("hotel_bookings", "customer_id", "customers"),
    ("hotel_bookings", "hotel_id", "hotel"),
)


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null-key rows, duplicate-key rows and keys with conflicting rows in each table.

    Feeds may contain exact duplicates, but no table may have a conflict. Rows are compared by a
    64-bit hash to avoid shuffling non-key columns.
    """

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        primary_key = DECLARED_TABLES[name].key
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        has_null_key = reduce(or_, map(F.isnull, primary_key))
        row_count = F.col("copies")
        return (
            df.groupBy(*primary_key)
            .agg(
                F.count("*").alias("copies"),
                (F.min(row_hash) < F.max(row_hash)).alias("disagree"),
            )
            .agg(
                F.lit(name).alias("table_name"),
                sum_or_zero(row_count).alias("total_rows"),
                sum_or_zero(F.when(has_null_key, row_count)).alias("null_key_rows"),
                sum_or_zero(F.when(~has_null_key, row_count - 1)).alias(
                    "repeated_rows"
                ),
                F.count_if(~has_null_key & F.col("disagree")).alias("conflicting_keys"),
            )
        )

    return reduce(
        DataFrame.unionByName, (audit_table(*table) for table in tables.items())
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and orphaned values of each foreign key, which would get a null dimension key."""

    def audit_key(table: str, column: str, parent_table: str) -> DataFrame:
        (primary_key,) = DECLARED_TABLES[parent_table].key
        parent_keys = tables[parent_table].select(F.col(primary_key).alias("known"))
        fk_value = F.col(column)
        row_count = F.col("count")
        is_orphan = fk_value.isNotNull() & F.col("known").isNull()
        return (
            tables[table]
            .groupBy(column)
            .count()
            .join(parent_keys, fk_value == F.col("known"), "left")
            .agg(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                sum_or_zero(row_count).alias("total_rows"),
                sum_or_zero(F.when(fk_value.isNull(), row_count)).alias("null_rows"),
                sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_values"),
            )
        )

    return reduce(
        DataFrame.unionByName, (audit_key(*foreign_key) for foreign_key in FOREIGN_KEYS)
    )


def find_late_arriving_customers(
    flights: DataFrame, hotels: DataFrame, customers: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Find customers with bookings but no profile, and the first extract they appear in, if any."""
    is_flight = F.col("booking_type") == "flight"
    missing_customers = (
        union_bookings(flights, hotels, "customer_id", "price")
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(is_flight).alias("flight_rows"),
            F.count_if(~is_flight).alias("hotel_rows"),
            F.sum("price").alias("total_revenue"),
        )
        # The optimizer would push an anti join below the aggregation, onto the skewed bookings.
        .join(
            customers.select("customer_id", F.lit(True).alias("known")),
            "customer_id",
            "left",
        )
        .filter(F.col("known").isNull())
        .drop("known")
    )
    first_seen = extracts.groupBy("customer_id").agg(
        F.min("extracted_at").alias("first_seen_at"),
        F.min_by("customer_country", "extracted_at").alias("customer_country"),
    )
    return missing_customers.join(first_seen, "customer_id", "left")


def vanished_customers(
    flights: DataFrame, hotels: DataFrame, observations: DataFrame
) -> DataFrame:
    """Find customers missing from the latest run, with their last-seen time and booking totals.

    The history still marks these customers as current, so nothing else reveals hard deletes in
    the source.
    """
    latest_run_time = observations.agg(F.max(VALID_FROM)).scalar()
    booking_totals = (
        union_bookings(flights, hotels, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_bookings"),
            F.max("full_date").alias("last_travel_date"),
        )
    )
    return (
        observations.groupBy("customer_id")
        .agg(F.max(VALID_FROM).alias("last_seen_at"))
        .filter(F.col("last_seen_at") < latest_run_time)
        .join(booking_totals, "customer_id", "left")
        .fillna(0, "total_bookings")
    )
