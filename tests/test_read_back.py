"""Tests for joining large fact tables to dimensions that cannot be broadcast."""

from pyspark.sql import functions as F

from tests.rows import values
from tripmart.operators.lookup import lookup_join
from tripmart.plans.star import denormalize_bookings


def test_block_lookup_spreads_hot_key_across_partitions(spark, in_blocks):
    fact_df = spark.range(6_000, numPartitions=1).withColumn(
        "key", F.lit(7).cast("bigint")
    )
    dim_df = spark.range(10, numPartitions=1).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(fact_df, dim_df, "key", in_blocks=True)
    partition_counts = values(
        joined_df.groupBy("found", F.spark_partition_id()).count(), "found", "count"
    )
    assert (
        sum(count for lookup_value, count in partition_counts if lookup_value == -7)
        == 6_000
    )
    assert max(count for _, count in partition_counts) < 2_400
