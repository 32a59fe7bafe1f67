"""Shuffle large tables as compressed columnar blocks.

Spark's row-based shuffle takes three to four times the space of the same rows in Parquet. Here
each task first packs its rows into blocks by target partition, and Spark shuffles the blocks.
Columns must have primitive types, and join keys must be integers or strings of matching types.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.operators import block_kernels
from tripmart.operators.sampling import TableSampler
from tripmart.operators.sizing import is_tiny
from tripmart.session import shuffle_partitions

PARTITION = "_partition"

# Below this row count, the Python worker overhead outweighs the savings.
MIN_ROWS = 1_000_000
# With more partitions, a block would hold too few rows to compress well.
MAX_PARTITIONS = 2_000
MIN_ROWS_PER_PARTITION = 500_000
# A task can sort this many bookings without spilling.
MAX_ROWS_PER_PARTITION = 1_000_000

_JOIN_TYPES = {"inner": "inner", "left": "left outer", "left_anti": "left anti"}


def partition_count(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, adjusted to avoid tiny blocks and oversized partitions."""
    preferred_count = min(shuffle_partitions(spark), rows // MIN_ROWS_PER_PARTITION)
    return max(preferred_count, math.ceil(rows / MAX_ROWS_PER_PARTITION), 1)


def should_use_blocks(rows: int, partitions: int) -> bool:
    """Return whether a block shuffle is worthwhile for the given row and partition counts."""
    return rows >= MIN_ROWS and partitions <= MAX_PARTITIONS


def should_use_blocks_for_sample(sampler: TableSampler) -> bool:
    """Return whether a block shuffle is worthwhile for the sampled table."""
    if sampler.table.isStreaming or is_tiny(sampler.table):
        return False
    return should_use_blocks(
        sampler.total, partition_count(sampler.table.sparkSession, sampler.total)
    )


def with_hash_partition(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Add the `PARTITION` ID that `repartition(count, *key)` or `bucketBy` would assign a row."""
    return rows.withColumn(PARTITION, F.pmod(F.hash(*key), F.lit(count)))


def shuffle_in_blocks(
    rows: DataFrame, count: int, *others: DataFrame, how: str = "left"
) -> DataFrame:
    """Shuffle `rows` into `count` partitions by the `PARTITION` column, and drop that column.

    Within each partition, rows are joined to the deduplicated rows of each of `others` on their
    shared columns. Each task holds its partition of `others` in memory.
    """
    output_fields = list(rows.drop(PARTITION).schema)
    build_schemas = []
    for schema in (other.drop(PARTITION).schema for other in others):
        build_schemas.append(to_arrow_schema(schema.toNullable()))
        if how != "left_anti":
            output_fields += [
                field for field in schema if field.name not in rows.columns
            ]
    packed_sides = [
        side.mapInArrow(
            partial(block_kernels.pack, by=PARTITION, side=index),
            block_kernels.BLOCK_SCHEMA,
        )
        for index, side in enumerate([*others, rows])
    ]
    unpack = partial(block_kernels.unpack, others=build_schemas, how=_JOIN_TYPES[how])
    return (
        reduce(DataFrame.union, packed_sides)
        .repartitionById(count, "partition")
        .sortWithinPartitions("side")
        .mapInArrow(unpack, StructType(output_fields).toNullable())
    )


def join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str, total: int
) -> DataFrame:
    """Join `rows` to the distinct rows of `other`; `total` is their combined row count.

    `how` is "inner", "left" or "left_anti". The two sides must share only the `key` columns.
    """
    count = partition_count(rows.sparkSession, total)
    return shuffle_in_blocks(
        with_hash_partition(rows, key, count),
        count,
        with_hash_partition(other, key, count),
        how=how,
    )


def partial_group_counts(rows: DataFrame) -> DataFrame:
    """Run `groupBy(*rows.columns).count()` map-side, without a shuffle, so groups may repeat."""
    return rows.mapInArrow(
        block_kernels.tally, rows.schema.toNullable().add("count", "long")
    )
