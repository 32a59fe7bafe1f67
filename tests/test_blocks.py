"""Tests that shuffling large tables once, in blocks, gives the same results as standard Spark."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import generate_flight_bookings, sum_stage_metric, values
from tripmart.operators import block_kernels, blocks
from tripmart.operators.changes import apply_changes
from tripmart.plans.facts import flight_fact, hotel_fact
from tripmart.sources.schemas import FLIGHT_BOOKINGS

FLIGHT_DIMENSIONS = ("dim_customer", "dim_airline", "dim_aircraft", "dim_airport")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_block_join_matches_spark_on_nulls_and_duplicates(spark, how):
    left_rows = [
        (1, "a", 1),
        (1, "a", 1),
        (None, "a", 2),
        (2, None, 3),
        (3, "🌴", None),
        (4, "", 5),
    ]
    right_rows = [
        (1, "a", 7),
        (1, "a", 8),
        (None, "a", 9),
        (2, None, 9),
        (3, "🌴", None),
        (1, "a", 7),
    ]
    left_df = spark.createDataFrame(
        left_rows, "n bigint, text string, own int"
    ).coalesce(1)
    right_df = spark.createDataFrame(
        right_rows, "n bigint, text string, found int"
    ).coalesce(1)
    joined_df = blocks.join(left_df, right_df, ["n", "text"], how, total=3_000_000)
    assert values(joined_df) == values(
        left_df.join(right_df.distinct(), ["n", "text"], how)
    )


def test_preserves_rows_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(block_kernels, "CHUNK_ROWS", 7)
    table = pa.table({"id": range(100), "to": [n % 3 for n in range(100)]})
    packed = block_kernels.pack(iter(table.to_batches(4)), "to", side=0)
    unpacked = pa.Table.from_batches(block_kernels.unpack(packed, [], "left outer"))
    assert sorted(unpacked["id"].to_pylist()) == list(range(100))


def test_applies_changes_without_shuffling_every_booking(spark, warehouse, in_blocks):
    flights_df = generate_flight_bookings(spark, 20_000)
    table = warehouse.live("flights")
    deletes_df = flights_df.filter("trip_id = 7").withColumns(
        {
            "change_id": F.col("seat_number").cast("bigint"),
            "change_type": F.lit("delete"),
        }
    )

    def apply_deletes():
        table.replace(
            apply_changes(flights_df, deletes_df.union(deletes_df), FLIGHT_BOOKINGS.key)
        )

    assert sum_stage_metric(spark, "shuffleWriteRecords", apply_deletes) < 2_000
    assert values(table.read()) == values(flights_df.filter("trip_id != 7"))
