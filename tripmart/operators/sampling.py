"""Row counts and samples used to plan a table's partitioning."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame

from tripmart.operators.sizing import is_tiny
from tripmart.session import shuffle_partitions

# The shared sample pool is sized by task count, or by row count when tasks are very large.
POOL_ROWS_PER_TASK = 400
ROWS_PER_POOL_ROW = 10_000


class TableSampler:
    """Draws samples from a table and lazily caches its row count."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self._pool, self._share = table, 1.0

    @classmethod
    def of(cls, source: DataFrame | TableSampler) -> TableSampler:
        return source if isinstance(source, TableSampler) else cls(source)

    @classmethod
    @contextmanager
    def shared(cls, table: DataFrame) -> Iterator[TableSampler]:
        """Yield a sampler backed by a sample pool that is built in one scan and cached until exit."""
        sampler = cls(table)
        if is_tiny(table) or not sampler.total:
            yield sampler
            return
        num_tasks = shuffle_partitions(table.sparkSession)
        pool_size = min(
            sampler.total,
            max(num_tasks * POOL_ROWS_PER_TASK, sampler.total // ROWS_PER_POOL_ROW),
        )
        sampler._pool, sampler._share = (
            sampler.draw(pool_size).persist(),
            pool_size / sampler.total,
        )
        try:
            yield sampler
        finally:
            sampler._pool.unpersist()

    @cached_property
    def total(self) -> int:
        return self.table.count()

    def draw(self, num_rows: int) -> DataFrame:
        """Sample approximately `num_rows` rows. The table must not be empty."""
        return self._pool.sample(
            min(1.0, num_rows / self.total / self._share), seed=num_rows
        )
