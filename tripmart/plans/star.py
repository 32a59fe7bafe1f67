"""Transform: rebuild all dimensions and facts from staging and the customer history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup_join
from tripmart.operators.sampling import TableSampler
from tripmart.plans import dimensions, facts, months
from tripmart.plans.bookings import BOOKING_TYPES
from tripmart.plans.journal import RunJournal
from tripmart.plans.snapshot import Snapshot
from tripmart.plans.staging import read_staged_tables
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources.schemas import FLIGHT_BOOKINGS, HOTEL_BOOKINGS
from tripmart.storage.table import WriteRejectedError

Star = Mapping[str, DataFrame]

PUBLISH_STEP = "publish"

# Table name -> (builder, input tables). Each layer depends only on the layers above it.
_DIMENSIONS = {
    "dim_aircraft": (dimensions.dim_aircraft, ["aircrafts"]),
    "dim_airline": (dimensions.dim_airline, ["airlines"]),
    "dim_airport": (dimensions.dim_airport, ["airports"]),
    "dim_hotel": (dimensions.dim_hotel, ["hotel"]),
    "dim_customer": (dimensions.dim_customer, ["customer_history"]),
    "dim_date": (dimensions.dim_date, ["flight_bookings", "hotel_bookings"]),
}
_BOOKING_FACTS = {
    "fct_flight_bookings": (
        facts.flight_fact,
        [
            "flight_bookings",
            "dim_customer",
            "dim_airline",
            "dim_aircraft",
            "dim_airport",
        ],
    ),
    "fct_hotel_bookings": (
        facts.hotel_fact,
        ["hotel_bookings", "dim_customer", "dim_hotel", "dim_date"],
    ),
}
_SUMMARIES = {
    "fct_daily_bookings": (
        facts.daily_fact,
        ["fct_flight_bookings", "fct_hotel_bookings"],
    ),
}
_MODELS = _DIMENSIONS | _BOOKING_FACTS | _SUMMARIES


def rebuild_star(warehouse: Warehouse) -> Star:
    """Rebuild and publish the star schema from stored data, without re-extracting the source."""
    staged_tables = read_staged_tables(warehouse)
    history = Snapshot(warehouse).read()
    return build_star(warehouse, staged_tables, history, warehouse.journal())


def build_star(
    warehouse: Warehouse,
    staged_tables: Mapping[str, DataFrame],
    customer_history: DataFrame,
    journal: RunJournal,
) -> Star:
    """Overwrite the dimensions, then the booking facts, then the daily fact, and publish them."""
    tables = {**staged_tables, "customer_history": customer_history}
    versions = dict.fromkeys(_MODELS)

    def build_model(name: str) -> None:
        builder, input_names = _MODELS[name]
        table = warehouse.mart(name)
        input_dfs = [tables[input_name] for input_name in input_names]
        versions[name] = journal.table_step(
            f"build_{name}",
            table,
            lambda: months.store(table, builder(*input_dfs), input_dfs[0]),
        )
        tables[name] = months.read(versions[name])

    def validate_and_publish() -> dict[str, int]:
        for booking_type in BOOKING_TYPES:
            fact = versions[f"fct_{booking_type}_bookings"]
            if fact.row_count() != (
                staged_count := staged_tables[f"{booking_type}_bookings"].count()
            ):
                raise WriteRejectedError(
                    f"{fact.folder.name} has {fact.row_count()} rows for {staged_count} bookings; "
                    "a source table repeats a primary key"
                )
        return {"release": warehouse.publish(versions)}

    for layer in (_DIMENSIONS, _BOOKING_FACTS, _SUMMARIES):
        run_concurrently(
            warehouse.spark, *[partial(build_model, name) for name in layer]
        )
    journal.step(PUBLISH_STEP, validate_and_publish)
    return {name: tables[name] for name in _MODELS}


def row_counts(tables: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """Return each table's `table_name` and its row count at read time."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias(column))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def resolve_booking_natural_keys(star: Star) -> DataFrame:
    """Resolve every booking's surrogate keys to the source's natural keys, where possible."""
    select_dim = partial(_role_playing_dimension, star)
    customers = select_dim("dim_customer", "customer_key", customer_id="customer_id")
    flights = _join_dimensions(
        star,
        "flight",
        FLIGHT_BOOKINGS.key,
        customers,
        select_dim("dim_date", "departure_date_key", full_date="full_date"),
        select_dim("dim_airline", "airline_key", provider_id="airline_id"),
    )
    hotels = _join_dimensions(
        star,
        "hotel",
        HOTEL_BOOKINGS.key,
        customers,
        select_dim("dim_hotel", "hotel_key", provider_id="hotel_id"),
        select_dim("dim_date", "check_in_date_key", full_date="full_date"),
    )
    output_columns = [
        *FLIGHT_BOOKINGS.key,
        "full_date",
        "customer_id",
        "provider_id",
        "price",
    ]
    bookings = flights.unionByName(hotels, allowMissingColumns=True)
    return bookings.select("booking_type", "booking_key", *output_columns)


def denormalize_bookings(star: Star) -> DataFrame:
    """Return every flight and hotel booking joined to its dimension attributes."""
    select_dim = partial(_role_playing_dimension, star)
    join_dims = partial(_join_dimensions, star)
    # The customer join may need a shuffle, so run it before the name columns widen the rows.
    customers = star["dim_customer"].select(
        "customer_key", "customer_id", "customer_country"
    )
    flights = join_dims(
        "flight",
        ["trip_id"],
        customers,
        select_dim("dim_date", "departure_date_key", full_date="full_date"),
        select_dim("dim_airline", "airline_key", provider_name="airline_name"),
        select_dim("dim_aircraft", "aircraft_key", aircraft_name="aircraft_name"),
        select_dim("dim_airport", "airport_src_key", source_city="city"),
        select_dim("dim_airport", "airport_dst_key", destination_city="city"),
    )
    hotels = join_dims(
        "hotel",
        ["trip_id"],
        customers,
        select_dim(
            "dim_hotel",
            "hotel_key",
            provider_name="hotel_name",
            destination_city="city",
        ),
        select_dim("dim_date", "check_in_date_key", full_date="full_date"),
    )
    return flights.unionByName(hotels, allowMissingColumns=True).select(
        "booking_type",
        "booking_key",
        "trip_id",
        "full_date",
        "customer_id",
        "customer_country",
        "provider_name",
        "aircraft_name",
        "source_city",
        "destination_city",
        "price",
    )


def count_bookings_per_version(star: Star) -> DataFrame:
    """Count the flight and hotel fact rows that reference each customer version."""
    versions = star["dim_customer"].select(
        "customer_key", "customer_id", "effective_date", "is_current"
    )
    for booking_type in BOOKING_TYPES:
        counts = star[f"fct_{booking_type}_bookings"].groupBy("customer_key").count()
        versions = versions.join(counts, "customer_key", "left").select(
            *versions.columns, F.zeroifnull("count").alias(f"{booking_type}_rows")
        )
    return versions


def _role_playing_dimension(
    star: Star, dimension: str, key: str, **columns: str
) -> DataFrame:
    """Select a dimension's surrogate key as the foreign key `key`, then the aliased `columns`."""
    dim_df = star[dimension]
    return dim_df.select(dim_df.columns[0], *columns.values()).toDF(key, *columns)


def _join_dimensions(
    star: Star, booking_type: str, ids: Sequence[str], *roles: DataFrame
) -> DataFrame:
    """Join a fact's key, `ids` and price to the dimensions in `roles`, dropping the join keys."""
    df = star[f"fct_{booking_type}_bookings"].select(
        F.col(f"{booking_type}_booking_key").alias("booking_key"),
        *ids,
        "price",
        *[dim_df.columns[0] for dim_df in roles],
    )
    sampler = TableSampler(df)
    for dim_df in roles:
        join_key = dim_df.columns[0]
        df = lookup_join(df, dim_df, join_key, keys_from=sampler, in_blocks=True).drop(
            join_key
        )
    return df.withColumn("booking_type", F.lit(booking_type))
