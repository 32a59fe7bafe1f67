"""Build the three fact tables. A null or unknown ID yields a null key and never drops a booking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import date_key
from tripmart.functions.measures import mean_price, stay_nights, booking_metrics
from tripmart.operators.keying import with_surrogate_keys
from tripmart.operators.lookup import lookup_join
from tripmart.operators.sampling import TableSampler
from tripmart.plans.dimensions import current_customers
from tripmart.sources.schemas import FLIGHT_BOOKINGS, HOTEL_BOOKINGS, OPERATIONAL_TABLES

FLIGHT_FACT_COLUMNS = (
    *FLIGHT_BOOKINGS.key,
    "customer_key",
    "airline_key",
    "aircraft_key",
    "airport_src_key",
    "airport_dst_key",
    "departure_date_key",
    "departure_time",
    "flight_duration",
    "travel_class",
    "price",
)
HOTEL_FACT_COLUMNS = (
    *HOTEL_BOOKINGS.key,
    "customer_key",
    "hotel_key",
    "check_in_date_key",
    "check_out_date_key",
    "price",
    "breakfast_included",
    "stay_duration_days",
)


def flight_fact(
    bookings: DataFrame,
    dim_customer: DataFrame,
    dim_airline: DataFrame,
    dim_aircraft: DataFrame,
    dim_airport: DataFrame,
) -> DataFrame:
    """Build the flight fact table, with one row per booked seat.

    The bookings are scanned four times: for the row count, for a sample used to plan both the
    joins and the key ranges, for the sizes and customers of those ranges, and for the fact itself.
    """
    bookings = bookings.select(*FLIGHT_BOOKINGS.columns)
    customer_keys = current_customers(dim_customer).select(
        "customer_id", "customer_key"
    )
    join_keys = (
        "customer_id",
        "airline_id",
        "aircraft_id",
        "airport_src",
        "airport_dst",
    )
    with TableSampler.shared(
        bookings.select(*FLIGHT_BOOKINGS.key, *join_keys)
    ) as sampler:
        keyed_df = with_flight_keys(
            bookings, dim_airline, dim_aircraft, dim_airport, sampler
        )
        return _build_fact(
            keyed_df, "flight", FLIGHT_FACT_COLUMNS, [customer_keys], sampler
        )


def hotel_fact(
    bookings: DataFrame,
    dim_customer: DataFrame,
    dim_hotel: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Build the hotel fact table, one row per stay. Dates outside `dim_date` get a null key."""
    # The date dimension is contiguous, so a range check can replace the join.
    min_date_key, max_date_key = dim_date.agg(
        F.min("date_key"), F.max("date_key")
    ).first()

    def nullify_out_of_range(key: str) -> Column:
        return F.when(
            F.col(key).between(F.lit(min_date_key), F.lit(max_date_key)), F.col(key)
        )

    bookings = bookings.select(*HOTEL_BOOKINGS.columns)
    dated_df = _with_stay_dates(bookings).withColumns(
        {
            key: nullify_out_of_range(key)
            for key in ("check_in_date_key", "check_out_date_key")
        }
    )
    key_maps = [
        current_customers(dim_customer).select("customer_id", "customer_key"),
        dim_hotel.select("hotel_id", "hotel_key"),
    ]
    return _build_fact(
        dated_df, "hotel", HOTEL_FACT_COLUMNS, key_maps, TableSampler(bookings)
    )


def daily_fact(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate the two booking facts by day and booking type. Null dates are numbered last."""

    def select_daily_columns(
        fact_df: DataFrame, date_key_column: str, booking_type: str
    ) -> DataFrame:
        return fact_df.select(
            F.col(date_key_column).alias("date_key"),
            F.lit(booking_type).alias("booking_type"),
            "price",
        )

    bookings = select_daily_columns(
        flights, "departure_date_key", "flight"
    ).unionByName(select_daily_columns(hotels, "check_in_date_key", "hotel"))
    return build_daily_fact_rows(
        bookings.groupBy("date_key", "booking_type").agg(*booking_metrics())
    )


def build_daily_fact_rows(daily_totals: DataFrame) -> DataFrame:
    """Build the daily fact rows from metrics aggregated by `date_key` and `booking_type`."""
    # An unpartitioned window is safe: it gets at most two rows per day, whatever the input size.
    key_window = Window.orderBy(F.asc_nulls_last("date_key"), "booking_type")
    return daily_totals.select(
        F.row_number().over(key_window).cast("bigint").alias("daily_booking_key"),
        "date_key",
        "booking_type",
        "total_bookings",
        "total_revenue",
        mean_price(),
    )


def with_flight_keys(
    flights: DataFrame,
    dim_airline: DataFrame,
    dim_aircraft: DataFrame,
    dim_airport: DataFrame,
    sampler: TableSampler | None = None,
) -> DataFrame:
    """Add airline, aircraft, airport and departure date keys to a batch or streaming DataFrame."""
    airport_keys = dim_airport.select("airport_id", "airport_key")
    keyed_df = flights
    for key_map in (
        dim_airline.select("airline_id", "airline_key"),
        dim_aircraft.select("aircraft_id", "aircraft_key"),
        airport_keys.toDF("airport_src", "airport_src_key"),
        airport_keys.toDF("airport_dst", "airport_dst_key"),
    ):
        keyed_df = lookup_join(
            keyed_df, key_map, key_map.columns[0], keys_from=sampler or flights
        )
    # The date dimension covers all departure dates by construction, so this key needs no join.
    return keyed_df.withColumn("departure_date_key", date_key("departure_date"))


def with_stay_keys(
    stays: DataFrame, customers: DataFrame, dim_hotel: DataFrame
) -> DataFrame:
    """Add the customer, hotel, check-in and check-out date keys, and the stay duration."""
    keyed_df = lookup_join(
        stays, customers.select("customer_id", "customer_key"), "customer_id"
    )
    keyed_df = lookup_join(
        keyed_df, dim_hotel.select("hotel_id", "hotel_key"), "hotel_id", keys_from=stays
    )
    return _with_stay_dates(keyed_df)


def _build_fact(
    df: DataFrame,
    booking_type: str,
    columns: Sequence[str],
    key_maps: Sequence[DataFrame],
    sampler: TableSampler,
) -> DataFrame:
    """Return the booking surrogate key and `columns`, from `df` or looked up in `key_maps`."""
    surrogate_key = f"{booking_type}_booking_key"
    natural_key = OPERATIONAL_TABLES[f"{booking_type}_bookings"].key
    required_columns = {*columns, *(key_map.columns[0] for key_map in key_maps)}
    df = df.select(*[column for column in df.columns if column in required_columns])
    return with_surrogate_keys(
        df, surrogate_key, natural_key, key_maps, sampler
    ).select(surrogate_key, *columns)


def _with_stay_dates(stays: DataFrame) -> DataFrame:
    return stays.withColumns(
        {
            "check_in_date_key": date_key("check_in_date"),
            "check_out_date_key": date_key("check_out_date"),
            "stay_duration_days": stay_nights(),
        }
    )
