"""Jaccard threshold bounds and candidate pair generation using an inverted index.

Uses only the DataFrame API. Thresholds are compared with integer arithmetic, so a pair exactly at
the threshold is a match.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer posting lists are distributed across tasks in blocks of this many sets.
SETS_PER_BLOCK = 256
# Number of length partitions between a set and its largest possible match.
_PARTITIONS_PER_RATIO = 4


class JaccardThreshold:
    """A minimum Jaccard similarity."""

    def __init__(self, similarity: float) -> None:
        if not 0 < similarity <= 1:
            raise ValueError("a similarity threshold lies above 0 and at most at 1")
        self.similarity = similarity
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        overlap = overlap.cast("bigint")
        return overlap * self._whole >= (size - overlap + other_size) * self._part

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of `size` needs to meet the threshold."""
        return F.ceil(size.cast("bigint") * self._part / self._whole)

    def longest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a matching set, given `overlap` with a set of `size`."""
        return (
            F.floor(overlap.cast("bigint") * self._whole / self._part) + overlap - size
        )

    def length_partition(self, size: Column) -> Column:
        """Bucket `size` geometrically, so each set's matches span an equally small partition range."""
        width = max(-math.log(self.similarity) / _PARTITIONS_PER_RATIO, 0.001)
        return F.floor(F.log1p(size) / width)


def candidate_pairs(
    probes: DataFrame, postings: DataFrame, item_col: str, threshold: JaccardThreshold
) -> DataFrame:
    """Return distinct pairs (`set_id` < `other_id`) that share an item and may meet the threshold.

    Both inputs have the posting list's `item_col` and number of `blocks`, plus `set_id`, `size`,
    `group` and `rest` (the number of the set's items at or after this item in the global order).
    At the first item two sets share, the smaller `rest` is an upper bound on their overlap.

    Posting lists are partitioned by set length, and each probe joins only the partitions that its
    `rest` allows. Pairs within the same `group` are excluded.
    """
    size, suffix_size = F.col("size"), F.col("rest")
    min_size = threshold.least_overlap(size)
    max_size = threshold.longest_partner(size, suffix_size)
    partitions = F.sequence(
        threshold.length_partition(min_size), threshold.length_partition(max_size)
    )
    probes = probes.withColumn("partition", F.explode(partitions))
    probes = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    postings = postings.select(
        item_col,
        threshold.length_partition(size).alias("partition"),
        F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block"),
        F.struct("set_id", "size", "group", "rest").alias("other"),
    )
    return (
        probes.join(postings, [item_col, "partition", "block"])
        .filter(F.col("group") != F.col("other.group"))
        .filter(
            threshold.is_met(
                F.least(suffix_size, "other.rest"), size, F.col("other.size")
            )
        )
        .select(
            F.least("set_id", "other.set_id").alias("set_id"),
            F.greatest("set_id", "other.set_id").alias("other_id"),
        )
        .distinct()
    )


def block_count(list_length: Column) -> Column:
    return F.ceil(list_length / SETS_PER_BLOCK).alias("blocks")
