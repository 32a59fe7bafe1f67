"""Data quality jobs that run on a directory of Parquet exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.run import run_warehouse
from tripmart.plans.snapshot import read_observations
from tripmart.plans.staging import read_staged_tables
from tripmart.plans.warehouse import Warehouse
from tripmart.quality import (
    conflicts,
    duplicates,
    integrity,
    quarantine,
    reconciliation,
)
from tripmart.session import run_concurrently
from tripmart.sources.parquet import FIRST_LOAD, ParquetSource, read_table, read_tables
from tripmart.sources.schemas import DECLARED_TABLES, OPERATIONAL_TABLES


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in every table and feed."""
    tables = {name: read_table(spark, source_dir, name) for name in DECLARED_TABLES}
    return integrity.audit_primary_keys(tables)


def booking_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the bookings that would get a null dimension key, for each foreign key."""
    tables = {name: read_table(spark, source_dir, name) for name in OPERATIONAL_TABLES}
    return integrity.audit_foreign_keys(tables)


def late_arriving_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers whose bookings arrived before their profile, and when it first appeared."""
    return integrity.find_late_arriving_customers(
        *read_tables(
            spark,
            source_dir,
            "flight_bookings",
            "hotel_bookings",
            "customers",
            "customer_extracts",
        )
    )


def vanished_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hard-deleted customers that are still current in the history, with booking totals."""
    bookings = read_tables(spark, source_dir, "flight_bookings", "hotel_bookings")
    return integrity.vanished_customers(
        *bookings, read_observations(spark, source_dir, attributes=[])
    )


def booking_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid bookings separately, and return the invalid ones with reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    flights, stays, customers = read_tables(
        spark, source_dir, "flight_bookings", "hotel_bookings", "customers"
    )
    validation_results = run_concurrently(
        spark,
        lambda: quarantine.screen_flights(warehouse, flights, customers),
        lambda: quarantine.validate_stays(warehouse, stays, customers),
    )
    return quarantine.get_rejected_bookings(*validation_results)


def warehouse_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = FIRST_LOAD,
) -> DataFrame:
    """Build the warehouse, then reconcile bookings and revenue from staging to the daily report."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = run_warehouse(ParquetSource(spark, source_dir), warehouse, run_time)
    return reconciliation.reconcile(read_staged_tables(warehouse), star)


def double_booked_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find seats that were sold more than once on the same flight and date."""
    return conflicts.double_booked_seats(
        read_table(spark, source_dir, "flight_bookings")
    )


def overlapping_hotel_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hotel stays that share a night with another stay by the same customer."""
    return conflicts.find_overlapping_stays(
        read_table(spark, source_dir, "hotel_bookings")
    )


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts that belong to the same person."""
    return duplicates.group_accounts(read_table(spark, source_dir, "customers"))


def hotel_listing_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate hotel listings by fuzzy matching on name and address."""
    return duplicates.match_listings(read_table(spark, source_dir, "hotel"))
