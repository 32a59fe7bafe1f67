"""The star schema as views over the source, for reports that shouldn't wait for a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import date_key
from tripmart.functions.measures import (
    sum_booking_metrics,
    stay_nights,
    booking_metrics,
)
from tripmart.plans import dimensions, facts
from tripmart.plans.bookings import union_bookings
from tripmart.sources.parquet import read_table, read_tables


class SourceStar(dict[str, DataFrame]):
    """The star schema tables used by reports, each defined lazily on first access.

    Reports join on surrogate keys but don't output them, so the source's natural keys are used
    instead and nothing is sorted, numbered or persisted. An orphaned id, like a null key, matches
    no dimension row, so every report returns the same result as on a materialized star schema.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        super().__init__()
        self._spark = spark
        self._source_dir = source_dir

    def __missing__(self, name: str) -> DataFrame:
        match name:
            case "dim_airline":
                view = self._read("airlines").withColumnRenamed(
                    "airline_id", "airline_key"
                )
            case "dim_airport":
                view = self._read("airports").withColumnRenamed(
                    "airport_id", "airport_key"
                )
            case "dim_hotel":
                view = self._read("hotel").withColumnRenamed("hotel_id", "hotel_key")
            case "dim_date":
                view = dimensions.dim_date(*self._bookings())
            case "fct_flight_bookings":
                view = self._flight_fact()
            case "fct_hotel_bookings":
                view = self._hotel_fact()
            case "fct_daily_bookings":
                view = self._daily_fact()
            case _:
                raise KeyError(name)
        self[name] = view
        return view

    def _flight_fact(self) -> DataFrame:
        return self._read("flight_bookings").select(
            F.col("airline_id").alias("airline_key"),
            F.col("airport_src").alias("airport_src_key"),
            F.col("airport_dst").alias("airport_dst_key"),
            date_key("departure_date").alias("departure_date_key"),
            "travel_class",
            "price",
        )

    def _hotel_fact(self) -> DataFrame:
        return self._read("hotel_bookings").select(
            F.col("hotel_id").alias("hotel_key"),
            date_key("check_in_date").alias("check_in_date_key"),
            "price",
            stay_nights().alias("stay_duration_days"),
        )

    def _daily_fact(self) -> DataFrame:
        """Build the daily fact and derive the date dimension's end date in a single scan."""
        flights, hotels = self._bookings()
        bookings = union_bookings(
            flights.withColumn("ends", F.col("departure_date")),
            hotels.withColumn("ends", F.col("check_out_date")),
            "price",
            "ends",
        )
        daily_totals = bookings.groupBy("full_date", "booking_type").agg(
            *booking_metrics(), F.max("ends").alias("end")
        )
        # A booking only falls outside the date dimension if its check-in is after the end date.
        # The unpartitioned window holds at most two rows per day.
        in_date_range = F.col("full_date") <= F.max("end").over(Window.partitionBy())
        keyed_df = daily_totals.withColumn(
            "date_key", F.when(in_date_range, date_key("full_date"))
        )
        return facts.build_daily_fact_rows(
            keyed_df.groupBy("date_key", "booking_type").agg(*sum_booking_metrics())
        )

    def _bookings(self) -> list[DataFrame]:
        return read_tables(
            self._spark, self._source_dir, "flight_bookings", "hotel_bookings"
        )

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._source_dir, name)
