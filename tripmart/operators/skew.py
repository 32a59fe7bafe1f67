"""Detect and mitigate shuffle skew caused by hot keys and duplicate rows.

Hot keys are detected by sampling. The sample affects only partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sampling import TableSampler
from tripmart.operators.sizing import is_tiny
from tripmart.session import shuffle_partitions

SAMPLE_ROWS_PER_TASK = 200
# Any key outside the top 200 holds under 0.5% of the rows. Those keys are joined unsalted, and
# adaptive query execution splits their partitions if they are still skewed.
MAX_HOT_KEYS = 200
# Keep salt buckets well below a task's size, since several may hash to the same partition.
PIECES_PER_TASK = 8

# The `xxhash64` of each hot key and its number of salt buckets.
HotKeys = Sequence[tuple[int, int]]


def detect_hot_keys(
    source: DataFrame | TableSampler, key_cols: Sequence[str]
) -> HotKeys:
    """Return the keys whose rows would fill more than half of an average shuffle partition."""
    sampler = TableSampler.of(source)
    if sampler.table.isStreaming or is_tiny(sampler.table) or not sampler.total:
        return []
    num_tasks = shuffle_partitions(sampler.table.sparkSession)
    sample_size = min(sampler.total, num_tasks * SAMPLE_ROWS_PER_TASK)
    rows_per_task = max(2.0, sample_size / num_tasks)
    top_keys = (
        sampler.draw(sample_size)
        .groupBy(F.xxhash64(*key_cols))
        .count()
        .filter(F.col("count") > rows_per_task / 2)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return [
        (key_hash, math.ceil(count / rows_per_task * PIECES_PER_TASK))
        for key_hash, count in top_keys
    ]


def assign_salt(
    key_cols: Sequence[str], hot_keys: HotKeys, hash_cols: Sequence[str]
) -> Column:
    """Return the salt for each row on the skewed side of a join.

    The salt is derived from a hash of `hash_cols`, so it is deterministic across task retries.
    """
    return F.pmod(F.hash(*hash_cols), _salt_count(key_cols, hot_keys))


def explode_salts(key_cols: Sequence[str], hot_keys: HotKeys) -> Column:
    """Replicate each row on the non-skewed side of a join once per salt value of its key."""
    return F.explode(F.sequence(F.lit(0), _salt_count(key_cols, hot_keys) - 1))


def deduplicate_if_skewed(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop exact duplicates if `df` is skewed on `key_cols`.

    Use before a window over `key_cols` whose result is unaffected by duplicates. Deduplication
    costs an extra shuffle, so it runs only if duplicates could overload a task.
    """
    return df.distinct() if detect_hot_keys(df, key_cols) else df


def _salt_count(key_cols: Sequence[str], hot_keys: HotKeys) -> Column:
    if not hot_keys:
        return F.lit(1)
    entries = ", ".join(f"{key_hash}L, {num_salts}" for key_hash, num_salts in hot_keys)
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*key_cols)), F.lit(1)
    )
