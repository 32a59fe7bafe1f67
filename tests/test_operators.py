"""Verify that the generic operators match plain Python results and mitigate data skew."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.rows import get_physical_plan, values
from tripmart.operators.lookup import lookup_join
from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.ranges import (
    distinct_with_successor,
    with_dense_key,
    with_exclusive_prefix_sum,
)
from tripmart.operators.skew import deduplicate_if_skewed
from tripmart.session import changed_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id"))
    return spark.range(6_000).withColumn("key", key)


def max_partition_share(df):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with changed_settings(df.sparkSession, no_coalesce_conf):
        sizes = np.bincount(
            [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
        )
    return sizes.max() / sizes.sum()


def test_dense_keys_follow_code_point_order_across_partitions(spark, as_if_large):
    keys = [
        (n % 3, text + str(n))
        for n in range(40)
        for text in ("", "a", "B", '"', "�", "🌴")
    ]
    df = spark.createDataFrame(
        random.Random(0).sample(keys, len(keys)), "n int, text string"
    )
    keyed_df = with_dense_key(df, "key", ["n", "text"], after=100)
    assert values(keyed_df) == [
        (key, *row) for key, row in enumerate(sorted(keys), start=101)
    ]


def test_dense_keys_balance_partitions_with_skewed_leading_column(skewed, as_if_large):
    assert (
        max_partition_share(with_dense_key(skewed.fillna(7), "number", ["key", "id"]))
        < 0.2
    )


def test_dense_keys_and_row_counts_are_correct_after_task_retries(
    spark, warehouse, as_if_large
):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 1
        ):
            raise OSError("the executor was lost")

    keyed_df = with_dense_key(spark.range(500, 0, -1), "key", ["id"])
    version = warehouse.mart("numbers").replace(
        keyed_df.mapInArrow(fail_once, keyed_df.schema)
    )
    assert version.row_count() == 500
    assert values(version.read()) == [(n, n) for n in range(1, 501)]


def test_prefix_sum_accumulates_across_partitions(spark, as_if_large):
    df = spark.range(100).withColumn("amount", F.col("id") % 7 - 2)
    totals_df = with_exclusive_prefix_sum(df, "before", "amount", ["id"])
    expected = accumulate((n % 7 - 2 for n in range(99)), initial=0)
    assert values(totals_df, "id", "before") == list(enumerate(expected))


def test_finds_successor_across_partition_boundaries(spark, as_if_large):
    def select_remainders(df):
        return df.select((F.col("id") % 50).alias("n"))

    pairs_df = distinct_with_successor(spark.range(300), select_remainders, "next")
    assert values(pairs_df, "n", "next.n") == [(n, n + 1) for n in range(49)] + [
        (49, None)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(
    spark, skewed, as_if_large, how
):
    dim_df = spark.range(5_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = lookup_join(skewed, dim_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert values(joined_df) == values(
        skewed.join(dim_df, "key", how), "id", "key", "found"
    )
    assert max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "limit, join",
    [("1m", "BroadcastHashJoin"), ("20k", "ShuffledHashJoin"), ("1k", "SortMergeJoin")],
)
def test_dimension_size_determines_join_strategy(spark, skewed, limit, join):
    dim_df = spark.range(5_000).select(
        F.col("id").alias("key"), F.col("id").alias("found")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert join in get_physical_plan(lookup_join(skewed, dim_df, "key"))


def test_deduplicates_only_when_keys_are_skewed(skewed, as_if_large):
    assert (
        deduplicate_if_skewed(skewed.select("key"), ["key"]).filter("key = 7").count()
        == 1
    )
    assert deduplicate_if_skewed(skewed, ["id"]) is skewed


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-5, 9) for _ in range(size)] for size in (1, 2, 7, 60)
    }
    prices = [
        (size, price) for size, group in groups.items() for price in [*group, None]
    ]
    df = spark.createDataFrame(prices, "group int, price int")
    quantiles_df = exact_quantiles(df, ["group"], "price", {"low": 0.25, "high": 0.75})
    expected = [
        (size, size, *np.quantile(group, [0.25, 0.75]))
        for size, group in groups.items()
    ]
    assert values(quantiles_df) == expected
