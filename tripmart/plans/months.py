"""Partition the booking facts by travel month, so date range reads can prune partitions."""

from __future__ import annotations

from datetime import date
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import date_key
from tripmart.operators.sizing import estimated_bytes
from tripmart.storage.table import Table, Version, writer

TRAVEL_MONTH = "travel_month"

# The date key column that assigns each fact table's rows to a day.
DATE_KEY_BY_FACT = {
    "fct_flight_bookings": "departure_date_key",
    "fct_hotel_bookings": "check_in_date_key",
    "fct_daily_bookings": "date_key",
}
PARTITIONED_FACTS = ("fct_flight_bookings", "fct_hotel_bookings")
MAX_GATHERED_BYTES = 32 * 1024 * 1024


def store(table: Table, df: DataFrame, source_df: DataFrame) -> Version:
    """Overwrite a mart table, partitioning by travel month if it is a booking fact.

    Each task writes one file per month in its data. If `source_df`, the stored input of `df`, is
    small, the rows are first rebalanced by month to avoid small files. Larger facts already have
    many rows per task and are written without an extra shuffle.
    """
    if table.name not in PARTITIONED_FACTS:
        return table.replace(df)

    def write_partitioned(output_df: DataFrame, path: str) -> None:
        writer(output_df).partitionBy(TRAVEL_MONTH).parquet(path)

    output_df = df.withColumn(
        TRAVEL_MONTH, _month_key(F.col(DATE_KEY_BY_FACT[table.name]))
    )
    if estimated_bytes(source_df) < MAX_GATHERED_BYTES:
        output_df = output_df.hint("rebalance", TRAVEL_MONTH)
    return table.write(
        table.latest(), output_df, {"all": F.lit(True)}, save=write_partitioned
    )


def read(
    version: Version, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Read a mart table, filtering facts by the optional `start_date` and `end_date` (inclusive).

    Rows with a null date key are excluded when either bound is set.
    """
    df = version.read()
    date_key_column = DATE_KEY_BY_FACT.get(version.folder.name)
    for bound_date, compare in ((start_date, ge), (end_date, le)):
        if bound_date and date_key_column:
            bound_key = date_key(F.lit(bound_date))
            df = df.filter(compare(F.col(date_key_column), bound_key))
            if TRAVEL_MONTH in df.columns:
                df = df.filter(compare(F.col(TRAVEL_MONTH), _month_key(bound_key)))
    return df.drop(TRAVEL_MONTH)


def _month_key(day_key: Column) -> Column:
    return F.floor(day_key / 100).cast("int")
