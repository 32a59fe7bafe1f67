"""Warehouse jobs that run on a directory of Parquet exports.

Jobs that write tables take a `warehouse_dir`. If it is omitted, they create a warehouse in the
session's scratch space. Their results are read back from the tables they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import history
from tripmart.operators.ranges import with_dense_key
from tripmart.plans import (
    dimensions,
    facts,
    incremental,
    months,
    point_in_time,
    staging,
    star,
)
from tripmart.plans.refresh import refresh_from_changes
from tripmart.plans.run import run_warehouse
from tripmart.plans.serving import MONTHLY_PRICES_SQL, run_query
from tripmart.plans.snapshot import Snapshot, read_observations
from tripmart.plans.source_star import SourceStar
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources import feeds
from tripmart.sources.parquet import FIRST_LOAD, ParquetSource, read_table, read_tables
from tripmart.sources.schemas import CUSTOMERS, OPERATIONAL_TABLES
from tripmart.storage.scratch import materialize


def warehouse_first_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = FIRST_LOAD,
) -> DataFrame:
    """Load, snapshot and build the full star schema, and return row counts for its nine tables."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return star.row_counts(run_warehouse(source, warehouse, run_time))


def star_schema_rebuild(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema with the full customer history and return denormalized bookings."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: staging.load_tables(source, warehouse),
        lambda: Snapshot(warehouse).merge_sightings(
            read_observations(spark, source_dir)
        ),
    )
    return star.denormalize_bookings(star.rebuild_star(warehouse))


def warehouse_refresh_from_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply new, changed and cancelled bookings to the star schema and return its bookings."""
    changes = read_tables(
        spark, source_dir, "flight_booking_changes", "hotel_booking_changes"
    )
    warehouse = _ensure_warehouse_built(spark, source_dir, warehouse_dir)
    return star.resolve_booking_natural_keys(refresh_from_changes(warehouse, *changes))


def warehouse_sql_serving(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    query: str = MONTHLY_PRICES_SQL,
) -> DataFrame:
    """Run a SQL query against the published star schema. Defaults to monthly ticket prices."""
    return run_query(_ensure_warehouse_built(spark, source_dir, warehouse_dir), query)


def staging_full_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and refresh all staging tables, and return source and staged row counts."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staging.load_tables(source, warehouse)
    staged_tables = staging.load_tables(source, warehouse)
    source_tables = {
        name: read_table(spark, source_dir, name) for name in OPERATIONAL_TABLES
    }
    return star.row_counts(source_tables, "source_rows").join(
        star.row_counts(staged_tables, "staged_rows"), "table_name"
    )


def staging_load_one_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    table: str = "flight_bookings",
) -> DataFrame:
    """Reload one source table into staging and return its staging view."""
    staging.load_tables(
        ParquetSource(spark, source_dir), Warehouse(spark, warehouse_dir), [table]
    )
    return spark.table(f"stg_{table}")


def staging_schema_mirror(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Mirror the source schema in staging and profile each staged column."""
    source = ParquetSource(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return staging.profile_columns(staging.load_tables(source, warehouse))


def customer_snapshot_initial(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = FIRST_LOAD,
) -> DataFrame:
    """Initialize the customer history with one open version per customer."""
    snapshot = Snapshot(Warehouse(spark, warehouse_dir))
    return snapshot.merge_run(
        read_table(spark, source_dir, "customers"), run_time
    ).read()


def customer_snapshot_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the initial load and then each later extract into the customer history, run by run."""
    customers, extracts = read_tables(
        spark, source_dir, "customers", "customer_extracts"
    )
    snapshot = Snapshot(Warehouse(spark, warehouse_dir))
    snapshot.merge_run(customers, FIRST_LOAD)
    snapshot.catch_up(extracts)
    return snapshot.read()


def customer_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the new and changed customers in each extract, with the attributes that changed."""
    changes = history.changes(
        read_observations(spark, source_dir), CUSTOMERS.key, FIRST_LOAD
    )
    return changes.withColumnRenamed(history.VALID_FROM, "extracted_at")


def dim_aircraft(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the aircraft dimension."""
    dim_df = dimensions.dim_aircraft(read_table(spark, source_dir, "aircrafts"))
    return _store(dim_df, warehouse_dir, "dim_aircraft")


def dim_airline(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the airline dimension."""
    dim_df = dimensions.dim_airline(read_table(spark, source_dir, "airlines"))
    return _store(dim_df, warehouse_dir, "dim_airline")


def dim_airport(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the airport dimension."""
    dim_df = dimensions.dim_airport(read_table(spark, source_dir, "airports"))
    return _store(dim_df, warehouse_dir, "dim_airport")


def dim_hotel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the hotel dimension."""
    dim_df = dimensions.dim_hotel(read_table(spark, source_dir, "hotel"))
    return _store(dim_df, warehouse_dir, "dim_hotel")


def dim_hotel_overwrite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the hotel dimension from the latest extract and return the changes."""
    warehouse_dir = Warehouse(spark, warehouse_dir).location
    extracts = read_table(spark, source_dir, "hotel_extracts")
    previous_dim, latest_extract = run_concurrently(
        spark,
        lambda: dim_hotel(spark, source_dir, warehouse_dir),
        lambda: materialize(feeds.latest_extract(extracts)),
    )
    refreshed_dim = _store(
        dimensions.dim_hotel(latest_extract), warehouse_dir, "dim_hotel"
    )
    return dimensions.detect_hotel_changes(previous_dim, refreshed_dim)


def dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension over the date range of all bookings."""
    dim_df = dimensions.dim_date(
        *read_tables(spark, source_dir, "flight_bookings", "hotel_bookings")
    )
    return _store(dim_df, warehouse_dir, "dim_date")


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD2 customer dimension with every version found in the extracts."""
    return _store(
        _build_customer_dimension(spark, source_dir), warehouse_dir, "dim_customer"
    )


def customer_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each customer, as used in fact table lookups."""
    return dimensions.current_customers(_build_customer_dimension(spark, source_dir))


def customer_key_remap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map customer surrogate keys from the initial build to those of the latest build."""
    initial_load = read_table(spark, source_dir, "customers")
    return point_in_time.build_key_mapping(
        initial_load, _build_customer_dimension(spark, source_dir)
    )


def fct_flight_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the flight fact table and the dimensions it joins to."""
    warehouse_dir = Warehouse(spark, warehouse_dir).location
    dim_dfs = _run_jobs_concurrently(
        [dim_customer, dim_airline, dim_aircraft, dim_airport],
        spark,
        source_dir,
        warehouse_dir,
    )
    bookings = read_table(spark, source_dir, "flight_bookings")
    fact_df = facts.flight_fact(bookings, *dim_dfs)
    return _store_fact(fact_df, bookings, warehouse_dir, "fct_flight_bookings")


def fct_hotel_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the hotel fact table and the dimensions it references."""
    warehouse_dir = Warehouse(spark, warehouse_dir).location
    dim_dfs = _run_jobs_concurrently(
        [dim_customer, dim_hotel, dim_date], spark, source_dir, warehouse_dir
    )
    bookings = read_table(spark, source_dir, "hotel_bookings")
    fact_df = facts.hotel_fact(bookings, *dim_dfs)
    return _store_fact(fact_df, bookings, warehouse_dir, "fct_hotel_bookings")


def fct_daily_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily fact table directly from the source bookings."""
    fact_df = SourceStar(spark, source_dir)["fct_daily_bookings"]
    return _store(fact_df, warehouse_dir, "fct_daily_bookings")


def fct_flight_customer_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each flight booking to the customer version that was valid on its departure date."""
    flights = read_table(spark, source_dir, "flight_bookings")
    return point_in_time.flights_as_of(
        flights, _build_customer_dimension(spark, source_dir)
    )


def revenue_by_country_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue attribution by the customer's point-in-time and current country."""
    flights, hotels = read_tables(
        spark, source_dir, "flight_bookings", "hotel_bookings"
    )
    observations = read_observations(spark, source_dir, ["customer_country"])
    return point_in_time.revenue_by_country(flights, hotels, observations)


def flight_bookings_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the staged flight bookings by merging their change feed month by month."""
    initial_load, changes = read_tables(
        spark, source_dir, "flight_bookings", "flight_booking_changes"
    )
    bookings = staging.open_staged_table(
        Warehouse(spark, warehouse_dir), "flight_bookings"
    )
    bookings.start(initial_load)
    incremental.catch_up(bookings, changes)
    return staging.register_staging_view("flight_bookings", bookings.rows())


def fct_hotel_bookings_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert changed hotel bookings into the fact table, preserving existing surrogate keys."""

    def build_key_map(table: str, entity: str) -> DataFrame:
        ids = read_table(spark, source_dir, table).select(f"{entity}_id")
        return materialize(with_dense_key(ids, f"{entity}_key", ids.columns))

    customer_keys, hotel_keys = run_concurrently(
        spark,
        lambda: build_key_map("customers", "customer"),
        lambda: build_key_map("hotel", "hotel"),
    )
    fact = incremental.LiveHotelFact(
        Warehouse(spark, warehouse_dir), customer_keys, hotel_keys
    )
    fact.start(read_table(spark, source_dir, "hotel_bookings"))
    fact.merge(read_table(spark, source_dir, "hotel_booking_changes"))
    return fact.read()


def fct_daily_bookings_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily totals for late, rescheduled, repriced and cancelled bookings."""
    full_load = read_tables(spark, source_dir, "flight_bookings", "hotel_bookings")
    totals = incremental.LiveDailyTotals(Warehouse(spark, warehouse_dir), *full_load)
    totals.catch_up(
        *read_tables(
            spark, source_dir, "flight_booking_changes", "hotel_booking_changes"
        )
    )
    return totals.read()


def _store(rows: DataFrame, warehouse_dir: str | None, name: str) -> DataFrame:
    return Warehouse(rows.sparkSession, warehouse_dir).mart(name).replace(rows).read()


def _store_fact(
    rows: DataFrame, bookings: DataFrame, warehouse_dir: str, name: str
) -> DataFrame:
    table = Warehouse(rows.sparkSession, warehouse_dir).mart(name)
    return months.read(months.store(table, rows, bookings))


def _ensure_warehouse_built(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse, running the initial build if it has no published release."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has_release():
        run_warehouse(ParquetSource(spark, source_dir), warehouse, FIRST_LOAD)
    return warehouse


def _run_jobs_concurrently(
    jobs: list[Callable], spark: SparkSession, *folders: str
) -> list[DataFrame]:
    return run_concurrently(spark, *[partial(job, spark, *folders) for job in jobs])


def _build_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = history.build_scd2_versions(
        read_observations(spark, source_dir), CUSTOMERS.key
    )
    return dimensions.dim_customer(materialize(versions))
