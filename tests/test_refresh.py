"""Verify that the first merge into a large staging table buckets it with few shuffle records."""

from pyspark.sql import functions as F

from tests.rows import generate_flight_bookings, sum_stage_metric, values
from tripmart.operators import blocks
from tripmart.plans.staging import open_staged_table


def test_large_load_is_bucketed_in_blocks_with_size_based_bucket_count(
    spark, warehouse, in_blocks, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_PARTITION", 2_000)
    flights_df = generate_flight_bookings(spark, 20_000)
    staged = open_staged_table(warehouse, "flight_bookings")
    staged.table.replace(flights_df)
    deletes_df = flights_df.filter("trip_id = 7").withColumns(
        {"last_change_id": F.lit(1).cast("bigint"), "is_deleted": F.lit(True)}
    )

    assert (
        sum_stage_metric(spark, "shuffleWriteRecords", lambda: staged.merge(deletes_df))
        < 2_000
    )
    assert (
        staged.table.mark("loaded")
        == len(staged.table.read("loaded").inputFiles())
        == 10
    )
    assert values(staged.rows()) == values(flights_df.filter("trip_id != 7"))
