"""Verify that writing a fact table partitioned by month minimizes disk usage."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.rows import sum_stage_metric, values
from tripmart.plans import months


def test_large_fact_is_written_with_zstd_and_without_shuffle(spark, warehouse):
    table = warehouse.mart("fct_flight_bookings")
    large_source_df = spark.range(10_000_000)
    df = spark.range(90).withColumn(
        "departure_date_key", 20260101 + F.col("id") % 3 * 100
    )

    def write_fact():
        months.store(table, df, large_source_df)

    assert sum_stage_metric(spark, "shuffleWriteBytes", write_fact) == 0
    stored_df = months.read(table.current())
    assert values(stored_df) == values(df)
    assert len({path.split("/")[-2] for path in stored_df.inputFiles()}) == 3
    footer = pq.read_metadata(stored_df.inputFiles()[0].removeprefix("file://"))
    assert footer.row_group(0).column(0).compression == "ZSTD"
