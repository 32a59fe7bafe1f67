"""Assign rows to shards using Maglev consistent hashing.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard has its own preference order over the slots of a prime-sized lookup table, and shards claim
their most preferred free slot round-robin. Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few slots among the others.

The table size depends on the shard count rather than the data volume, so the table is broadcast.
Assigning a row takes one hash and one lookup, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keeps imbalance below 1% for up to 655 shards. Keep it fixed when adding or removing shards.
TABLE_SIZE = 65_537
# Maximum slot count, which limits the broadcast size (8 bytes per slot).
MAX_TABLE_SIZE = 2**22


def build_slot_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of `shards`."""
    if not 1 < size <= MAX_TABLE_SIZE or any(
        size % d == 0 for d in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shards) == len(set(shards)) <= size:
        raise ValueError(
            "shards must be distinct, at least one, and no more than slots"
        )

    shard_by_slot: dict[int, int] = {}
    preferences = [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    for shard, slots in islice(cycle(preferences), size):
        shard_by_slot[next(slot for slot in slots if slot not in shard_by_slot)] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def with_shard(
    df: DataFrame,
    shards: int | Sequence[int],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the `slot` that `key_cols` hash to and the `shard` that owns it.

    `shards` is a shard count or a sequence of shard ids. Rows with equal keys, including null keys,
    go to the same shard. If many ids may be null or duplicated, add `text` to the key to avoid skew.
    """
    shard_ids = range(shards) if isinstance(shards, int) else shards
    lookup = _create_slot_df(df.sparkSession, build_slot_table(shard_ids, table_size))
    df = df.withColumn(
        "slot", F.pmod(F.xxhash64(*key_cols), F.lit(table_size)).cast("int")
    )
    df = df.drop("shard")
    return df.join(F.broadcast(lookup), df["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `with_shard` output to a new directory as Parquet, partitioned by shard.

    Rebalancing splits large shards across tasks and coalesces small ones.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Generate a shard's slot permutation. `size` is prime, so any smaller step visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    skip = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return (slot % size for slot in count(offset, skip))


def _create_slot_df(spark: SparkSession, shard_by_slot: list[int]) -> DataFrame:
    table = F.from_json(F.lit(json.dumps(shard_by_slot)), "array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(table).alias("slot", "shard")
    )
