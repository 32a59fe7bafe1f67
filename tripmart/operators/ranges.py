"""Window functions over a global ordering, without moving all rows to a single partition.

A window with no `partitionBy` runs in a single task. This module splits the sort order into
ranges of similar size and sorts each range in its own partition. Anything a range needs from the
others (an offset or a boundary row) is passed in as a literal.

Range boundaries are fixed before the shuffle, so every pass and every task retry assigns a row to
the same range, which `repartitionByRange` doesn't guarantee. Boundaries use the full sort key, so
a skewed value in its first column is spread over many ranges.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripmart.operators.sampling import TableSampler
from tripmart.operators.sizing import is_tiny
from tripmart.session import shuffle_partitions

RANGE = "_range"

MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_RANGE = 20_000_000
# These two cap what the driver collects for planning. Beyond them, ranges grow and sorts spill.
MAX_RANGES = 50_000
MAX_SAMPLE_ROWS = 1_000_000
SAMPLE_ROWS_PER_RANGE = 100

_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RangeBounds:
    """JSON-encoded range partition boundaries, sorted ascending by the columns of `key`."""

    key: StructType
    cuts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame | TableSampler,
        order_by: Sequence[str],
        rows_per_range: int | None = None,
    ) -> RangeBounds:
        """Compute boundaries for similarly sized ranges, choosing their number from the row count.

        If rows are expensive to process, set `rows_per_range` to lower the minimum range size.
        """
        return cls.of_derived(rows, lambda df: df.select(*order_by), rows_per_range)

    @classmethod
    def of_derived(
        cls,
        rows: DataFrame | TableSampler,
        derive_keys: Callable[[DataFrame], DataFrame],
        rows_per_range: int | None = None,
    ) -> RangeBounds:
        """Like `of`, for the keys `derive_keys(rows)`. Only a bounded sample of them is computed.

        The sample affects only partition balance, never the result.
        """
        source = TableSampler.of(rows)
        keys_df = derive_keys(source.table)
        if is_tiny(source.table):
            return cls(keys_df.schema)
        count = _range_count(
            source.total, shuffle_partitions(keys_df.sparkSession), rows_per_range
        )
        return cls._sampled(source, derive_keys, count)

    @classmethod
    def into(
        cls, source: TableSampler, order_by: Sequence[str], count: int
    ) -> RangeBounds:
        """Compute boundaries that split `source` into at most `count` similarly sized ranges."""
        return cls._sampled(source, lambda df: df.select(*order_by), count)

    @classmethod
    def _sampled(
        cls,
        source: TableSampler,
        derive_keys: Callable[[DataFrame], DataFrame],
        count: int,
    ) -> RangeBounds:
        keys_df = derive_keys(source.table)
        if count == 1:
            return cls(keys_df.schema)

        sample_size = min(count * SAMPLE_ROWS_PER_RANGE, MAX_SAMPLE_ROWS)
        sample = (
            derive_keys(source.draw(sample_size))
            .orderBy(*keys_df.columns)
            .limit(2 * sample_size)
            .select(F.to_json(F.struct("*"), _EXACT_JSON))
            .collect()
        )
        bounds = (
            [sample[len(sample) * i // count][0] for i in range(1, count)]
            if sample
            else []
        )
        return cls(keys_df.schema, tuple(dict.fromkeys(bounds)))

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the range id column `RANGE`: the number of boundaries at or before the row's key.

        Uses a binary search with one projection per level, so the size of the generated code is
        logarithmic in the number of ranges.
        """
        sort_key = F.struct(*self.key.names)
        node_index = F.col(RANGE)
        rows = rows.withColumn(RANGE, F.lit(0))
        for depth in reversed(range(len(self.cuts).bit_length())):
            step = 1 << depth
            level_bounds = self._literal(self.cuts[step - 1 :: 2 * step])
            branch = F.when(sort_key >= F.get(level_bounds, node_index), 1).otherwise(0)
            rows = rows.withColumn(RANGE, node_index * 2 + branch)
        return rows

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add the `RANGE` column and repartition so that each range has its own partition."""
        return self.label(rows).repartitionById(self.count, RANGE)

    def window(self) -> WindowSpec:
        """Return a window for the output of `spread`, partitioned by range and ordered by key."""
        return Window.partitionBy(RANGE).orderBy(*self.key.names)

    def total_before(self, rows: DataFrame, amount: Column) -> Column:
        """Return the sum of `amount` over the `rows` in all ranges before a row's `RANGE`."""
        return self.labelled_total_before(self.label(rows), amount)

    def labelled_total_before(self, labelled_df: DataFrame, amount: Column) -> Column:
        """Like `total_before`, for a DataFrame that already has the `RANGE` column."""
        if not self.cuts:
            return F.lit(0).cast("bigint")
        sums = dict(labelled_df.groupBy(RANGE).agg(F.sum(amount)).collect())
        offsets = accumulate(
            (sums.get(index) or 0 for index in range(self.count)), initial=0
        )
        return F.get(
            F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), RANGE
        )

    def next_cut(self) -> Column:
        """Return the lower bound of the range after a row's `RANGE`, or null for the last range."""
        return F.get(self._literal(self.cuts), RANGE)

    def _literal(self, bounds: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(bounds)}]"), ArrayType(self.key), _EXACT_JSON
        )


def with_dense_key(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    *,
    after: int = 0,
    keys_from: DataFrame | TableSampler | None = None,
) -> DataFrame:
    """Prepend a sequential key column (`after + 1`, `after + 2`, ...) ordered by `order_by`.

    The `order_by` columns must uniquely identify a row. Planning the ranges scans them several
    times, so if `rows` is expensive, pass a plain table with exactly the same keys as `keys_from`.
    """
    sampler = TableSampler.of(rows if keys_from is None else keys_from)
    ranges = RangeBounds.of(sampler, order_by)
    offset = ranges.total_before(sampler.table, F.lit(1))
    return number_within_ranges(ranges.spread(rows), name, order_by, offset + after)


def number_within_ranges(
    partitioned_df: DataFrame, name: str, order_by: Sequence[str], after: Column
) -> DataFrame:
    """Number each range's rows by `order_by`, starting at that range's `after + 1`.

    Each range must already be in its own partition.
    """
    # The id's lower 33 bits are the row's position in the sorted partition, which is stable across
    # task retries. `row_number` would give the same result, but buffers the whole range again.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    return sorted_df.select(
        (after + position + 1).alias(name), *partitioned_df.drop(RANGE).columns
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, name: str, amount_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the running total of the integer `amount_col` by `order_by`, excluding the current row.

    The `order_by` columns must uniquely identify a row. `rows` is scanned several times.
    """
    ranges = RangeBounds.of(rows, order_by)
    preceding_window = ranges.window().rowsBetween(Window.unboundedPreceding, -1)
    sum_in_range = F.coalesce(F.sum(amount_col).over(preceding_window), F.lit(0))
    prefix_sum = ranges.total_before(rows, F.col(amount_col)) + sum_in_range
    return ranges.spread(rows).select(*rows.columns, prefix_sum.alias(name))


def distinct_with_successor(
    rows: DataFrame, derive_keys: Callable[[DataFrame], DataFrame], name: str
) -> DataFrame:
    """Deduplicate `derive_keys(rows)` and add the next row, ordered by all columns, as a struct.

    `derive_keys` must be a row-wise transformation. Each boundary is then an actual derived row,
    the first in its range, and serves as the successor of the previous range's last row.
    """
    ranges = RangeBounds.of_derived(rows, derive_keys)
    keys_df = derive_keys(rows)
    next_in_range = F.lead(F.struct(*keys_df.columns)).over(ranges.window())
    successor = F.coalesce(next_in_range, ranges.next_cut())
    return ranges.spread(keys_df.distinct()).select(
        *keys_df.columns, successor.alias(name)
    )


def _range_count(rows: int, num_tasks: int, rows_per_range: int | None) -> int:
    """Choose the number of ranges: one per task, adjusted for the range size and count limits."""
    preferred_ranges = min(
        num_tasks, math.ceil(rows / (rows_per_range or MIN_ROWS_PER_RANGE))
    )
    min_ranges = math.ceil(rows / MAX_ROWS_PER_RANGE)
    return min(max(preferred_ranges, min_ranges, 1), MAX_RANGES)
