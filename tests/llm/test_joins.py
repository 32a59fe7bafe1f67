"""Test that salting a hot key changes the partitioning of a join but not its result."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.rows import get_physical_plan, values
from tripmart.llm.joins import salted_join
from tripmart.session import changed_settings

ROWS, TASKS = 9_000, 16


def make_skewed_tables(spark, hot_key):
    """Build a table with `hot_key` in a third of its rows, and a lookup with two rows per lower-half site."""
    site = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("bigint")).otherwise(
        F.col("id")
    )
    lookup_df = spark.range(ROWS).select(
        (F.col("id") % (ROWS // 2)).alias("site"), F.col("id").alias("entry")
    )
    return spark.range(ROWS).withColumn("site", site), lookup_df


@pytest.mark.parametrize("hot, how", [(7, "inner"), (7, "left"), (None, "left")])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, as_if_large, hot, how
):
    def get_max_partition_fraction(df):
        row_counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(row_counts) / sum(row_counts)

    skewed_df, lookup_df = make_skewed_tables(spark, hot)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    with changed_settings(spark, no_aqe_conf):
        unsalted = skewed_df.join(lookup_df, "site", how)
        salted = salted_join(skewed_df, lookup_df, ["site"], ["id"], how)
        assert values(salted) == values(unsalted)
        assert (
            get_max_partition_fraction(salted) < 0.15
            and get_max_partition_fraction(unsalted) > 0.25
        )


def test_handles_conflicting_columns_and_empty_input(spark, as_if_large):
    skewed_df, lookup_df = make_skewed_tables(spark, 7)
    skewed_df = with_conflicting_columns(skewed_df, "salt")
    assert_columns_preserved(
        salted_join(skewed_df, lookup_df, ["site"], ["id"]), skewed_df
    )
    assert salted_join(skewed_df.limit(0), lookup_df, ["site"], ["id"]).count() == 0


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        salted_join(*make_skewed_tables(spark, 7), ["site"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan
