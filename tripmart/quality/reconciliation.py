"""Reconcile booking counts and revenue between staging and the fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_or_zero
from tripmart.plans.bookings import BOOKING_TYPES
from tripmart.plans.star import Star
from tripmart.reports.volume import daily_volume
from tripmart.session import run_concurrently
from tripmart.storage.scratch import materialize_with_metrics

SURROGATE_KEYS = {
    "dim_aircraft": "aircraft_key",
    "dim_airline": "airline_key",
    "dim_airport": "airport_key",
    "dim_hotel": "hotel_key",
    "dim_customer": "customer_key",
    "fct_flight_bookings": "flight_booking_key",
    "fct_hotel_bookings": "hotel_booking_key",
    "fct_daily_bookings": "daily_booking_key",
}


class ReconciliationError(RuntimeError):
    """Raised when stored tables fail a consistency check."""


def reconcile(staged_tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Validate the star schema's surrogate keys and return the result of `compare_layers`."""
    comparison_df, _ = run_concurrently(
        star["dim_date"].sparkSession,
        lambda: compare_layers(staged_tables, star),
        lambda: check_surrogate_keys(star),
    )
    return comparison_df


def compare_layers(staged_tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Return bookings and revenue by layer and booking type, with the differences from staging.

    Only the report layer may differ, as it excludes bookings with no match in the date dimension.
    A difference in any other layer raises `ReconciliationError`.
    """
    layers = {
        "staging": _as_daily_rows(
            staged_tables["flight_bookings"], staged_tables["hotel_bookings"]
        ),
        "fact": _as_daily_rows(star["fct_flight_bookings"], star["fct_hotel_bookings"]),
        "daily": star["fct_daily_bookings"],
        "report": daily_volume(star),
    }
    totals = reduce(
        DataFrame.unionByName,
        (_aggregate_layer_totals(*layer) for layer in layers.items()),
    )

    def diff_from_staging(measure: str) -> Column:
        staging_total = F.max(F.when(F.col("layer") == "staging", F.col(measure)))
        return staging_total.over(Window.partitionBy("booking_type")) - F.col(measure)

    has_mismatch = (F.col("missing_bookings") != 0) | (F.col("missing_revenue") != 0)
    comparison_df, metrics = materialize_with_metrics(
        totals.withColumn(
            "missing_bookings", diff_from_staging("total_bookings")
        ).withColumn("missing_revenue", diff_from_staging("total_revenue")),
        loss=F.min(
            F.when(
                has_mismatch & (F.col("layer") != "report"), F.to_json(F.struct("*"))
            )
        ),
    )
    if metrics["loss"]:
        raise ReconciliationError(f"a layer differs from staging: {metrics['loss']}")
    return comparison_df


def check_surrogate_keys(star: Star) -> None:
    """Raise `ReconciliationError` unless every table's keys are unique and contiguous from 1.

    Exact distinct counts use bitmaps of 32,768 keys each to avoid shuffling the fact tables.
    """
    keys = reduce(
        DataFrame.union,
        (
            star[table].select(
                F.lit(table).alias("table_name"), F.col(key).alias("key")
            )
            for table, key in SURROGATE_KEYS.items()
        ),
    )
    row_count = F.sum("rows")
    is_dense = (
        (F.min("low") == 1)
        & (F.max("high") == row_count)
        & (F.sum("different") == row_count)
    )
    invalid_tables = (
        keys.groupBy("table_name", F.bitmap_bucket_number("key"))
        .agg(
            F.count("*").alias("rows"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("key"))).alias(
                "different"
            ),
        )
        .groupBy("table_name")
        .agg(is_dense.eqNullSafe(True).alias("is_dense"))
        .filter(~F.col("is_dense"))
        .collect()
    )
    if invalid_tables:
        table_names = ", ".join(sorted(row.table_name for row in invalid_tables))
        raise ReconciliationError(
            f"surrogate keys have gaps or repeats in {table_names}"
        )


def _as_daily_rows(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Project individual bookings onto the daily fact's booking type and measure columns."""
    return (
        flights.select(F.lit("flight"), F.lit(1), "price")
        .union(hotels.select(F.lit("hotel"), F.lit(1), "price"))
        .toDF("booking_type", "total_bookings", "total_revenue")
    )


def _aggregate_layer_totals(layer: str, df: DataFrame) -> DataFrame:
    """Return one row of totals per booking type, including types with no rows."""

    def aggregate_type(booking_type: str) -> Column:
        matches_type = F.col("booking_type") == booking_type
        return F.struct(
            F.lit(booking_type).alias("booking_type"),
            F.lit(layer).alias("layer"),
            sum_or_zero(F.when(matches_type, F.col("total_bookings"))).alias(
                "total_bookings"
            ),
            sum_or_zero(F.when(matches_type, F.col("total_revenue"))).alias(
                "total_revenue"
            ),
        )

    return df.agg(F.array(*map(aggregate_type, BOOKING_TYPES)).alias("types")).select(
        F.inline("types")
    )
