"""Streaming deduplication for CDC feeds with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_changes(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each change's `change_id` and `columns` once, when first seen. Requires update mode.

    State never expires, so duplicates are dropped however late they arrive. Unlike streaming
    `dropDuplicates`, an aggregation combines duplicates map-side before the shuffle, so a heavily
    duplicated change doesn't overload the task that holds its state.
    """
    return (
        changes_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("change_id", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_inserts(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter a CDC stream to inserts and apply `deduplicate_changes`."""
    return deduplicate_changes(
        changes_df.filter(F.col("change_type") == "insert"), columns
    )
