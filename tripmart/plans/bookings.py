"""A unified view of flights and hotel stays as bookings with a date and a price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import mean_price, booking_metrics
from tripmart.operators.changes import BATCH, IS_DELETED
from tripmart.sources.schemas import FLIGHT_BOOKINGS

BOOKING_TYPES = ("flight", "hotel")
BOOKING_KEY = ("trip_id", "booking_type", "flight_number", "seat_number")


def union_bookings(flights: DataFrame, hotels: DataFrame, *columns: str) -> DataFrame:
    """Union both tables as `booking_type`, `full_date` (departure or check-in) and `columns`."""

    def to_booking_schema(df: DataFrame, booking_type: str, date_col: str) -> DataFrame:
        return df.select(
            F.lit(booking_type).alias("booking_type"),
            F.col(date_col).alias("full_date"),
            *columns,
        )

    return to_booking_schema(flights, "flight", "departure_date").unionByName(
        to_booking_schema(hotels, "hotel", "check_in_date")
    )


def union_bookings_with_keys(
    flights: DataFrame, hotels: DataFrame, *columns: str
) -> DataFrame:
    """Like `union_bookings`, but also include `price` and the `BOOKING_KEY` columns.

    Hotel stays get empty strings for their flight and seat numbers.
    """
    hotels = hotels.withColumns({"flight_number": F.lit(""), "seat_number": F.lit("")})
    return union_bookings(flights, hotels, *FLIGHT_BOOKINGS.key, "price", *columns)


def compute_daily_deltas(revisions: DataFrame) -> DataFrame:
    """Convert booking revisions from `get_effective_revisions` into deltas to the daily totals.

    Each revision subtracts its previous values from the old date and adds its new values to the
    new date.
    """

    def build_delta(revision: Column, sign: int) -> Column:
        return F.struct(
            revision.full_date.alias("full_date"),
            F.lit(sign).alias("total_bookings"),
            (revision.price.cast("bigint") * sign).alias("total_revenue"),
            (revision.price.isNotNull().cast("int") * sign).alias("priced_bookings"),
            (~revision[IS_DELETED]).alias("counts"),
        )

    delta_pair = F.array(
        build_delta(F.col("before"), -1), build_delta(F.struct(*revisions.columns), 1)
    )
    deltas = revisions.select(BATCH, "booking_type", F.inline(delta_pair))
    return deltas.filter("counts").drop("counts")


def explode_booking_types() -> Column:
    """Return a `booking_type` column that explodes each row into one row per type."""
    return F.explode(F.lit(list(BOOKING_TYPES))).alias("booking_type")


def aggregate_daily_bookings(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate bookings by date and type. Null dates form one row per type."""
    bookings = union_bookings(flights, hotels, "price")
    return bookings.groupBy("full_date", "booking_type").agg(*booking_metrics())


def compute_daily_metrics(daily_totals: DataFrame) -> DataFrame:
    """Return the daily reporting metrics: booking count, revenue and mean price."""
    return daily_totals.select(
        "full_date", "booking_type", "total_bookings", "total_revenue", mean_price()
    )
