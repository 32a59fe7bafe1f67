"""Tests for point-in-time joins against a brute-force search of each key's versions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import get_physical_plan, values
from tripmart.operators.asof import MAX_VERSIONS_COMPARED, as_of_join
from tripmart.session import changed_settings

AGENCY, REGULAR, UNKNOWN = 1, 2, 3
VERSIONS_SCHEMA = (
    "customer bigint, tier int, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
BOOKINGS_SCHEMA = "booking bigint, customer bigint, booked timestamp_ntz"


def day(offset):
    return datetime(2026, 1, 1) + timedelta(days=offset)


def make_versions(customer, num_versions):
    """Build `num_versions` consecutive daily versions. The second has a null tier."""
    return [
        (
            customer,
            None if n == 1 else n,
            day(n),
            day(n + 1) if n + 1 < num_versions else None,
        )
        for n in range(num_versions)
    ]


def brute_force_asof_join(bookings, versions, how):
    for booking, customer, booked_at in bookings:
        history = [
            (tier, valid_from)
            for key, tier, valid_from, _ in versions
            if key == customer
        ]
        if history and booked_at:
            candidates = [
                history[0],
                *(version for version in history if version[1] <= booked_at),
            ]
            yield booking, candidates[-1][0]
        elif how == "left":
            yield booking, None


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("length", [MAX_VERSIONS_COMPARED, MAX_VERSIONS_COMPARED + 1])
def test_joins_version_valid_at_event_time(spark, as_if_large, length, how):
    versions = make_versions(AGENCY, length) + make_versions(REGULAR, 3)
    timestamps = [
        None,
        *(day(half_days / 2) for half_days in range(-3, 2 * length + 3)),
    ]
    customers = [AGENCY] * 5 + [REGULAR, UNKNOWN, None]
    bookings = [
        (n, customers[n % 8], timestamps[n // 8]) for n in range(8 * len(timestamps))
    ]
    joined_df = as_of_join(
        spark.createDataFrame(bookings, BOOKINGS_SCHEMA),
        spark.createDataFrame(versions, VERSIONS_SCHEMA),
        ["customer"],
        F.col("booked"),
        how,
    )
    assert joined_df.columns == ["booking", "customer", "booked", "tier"]
    assert values(joined_df, "booking", "tier") == list(
        brute_force_asof_join(bookings, versions, how)
    )


def test_hot_key_with_long_history_is_split_across_partitions_without_join(
    spark, as_if_large
):
    bookings_df = spark.range(20_000).withColumn(
        "customer", F.lit(AGENCY).cast("bigint")
    )
    booking_date = F.date_add(F.lit(day(0).date()), (F.col("id") % 500).cast("int"))
    versions_df = spark.createDataFrame(make_versions(AGENCY, 500), VERSIONS_SCHEMA)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = as_of_join(
            bookings_df, versions_df, ["customer"], booking_date.cast("timestamp_ntz")
        )
        correct_df = joined_df.filter("tier <=> nullif(id % 500, 1)")
        partition_counts = [
            count
            for _, count in correct_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert "Join" not in get_physical_plan(joined_df)
    assert sum(partition_counts) == 20_000 and max(partition_counts) < 20_000 / 3
