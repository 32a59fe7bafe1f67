"""Sinks that write streams to live tables.

After a failure, Spark retries the unfinished micro-batch. Every sink is idempotent, which gives
exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tripmart.plans.warehouse import Warehouse
from tripmart.storage.table import Table
from tripmart.streaming.stream import ROCKSDB_STATE_STORE_CONF, StreamingJob

# Progress marker that stores the ID of the last micro-batch committed to a table.
LAST_BATCH = "last_batch"


def overwrite_sink(
    warehouse: Warehouse, name: str, totals_df: DataFrame
) -> StreamingJob:
    """Overwrite the table with the complete result of a small aggregation on each micro-batch."""
    table = warehouse.live(name)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return StreamingJob(
        writer, warehouse.stream(name), lambda: read_or_empty(table, totals_df.schema)
    )


def aggregate_sink(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> StreamingJob:
    """Merge each micro-batch into stored aggregates. Group count must not scale with row count.

    `measures` maps columns to aggregate functions, which must work on partial results (e.g. sum).
    """
    table = warehouse.live(name)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(table, batch_df, batch_id):
            grouped = (
                read_or_empty(table, df.schema)
                .unionByName(batch_df)
                .groupBy(*group_keys)
            )
            totals_df = grouped.agg(
                *[
                    agg_func(column).alias(column)
                    for column, agg_func in measures.items()
                ]
            )
            table.replace(totals_df, marks={LAST_BATCH: batch_id})

    return foreach_batch_sink(warehouse, name, df, merge_batch, df.schema)


def append_sink(warehouse: Warehouse, name: str, df: DataFrame) -> StreamingJob:
    """Append each micro-batch of `df` to the live table `name`."""
    table = warehouse.live(name)
    return foreach_batch_sink(
        warehouse,
        name,
        df,
        lambda *batch_args: append_idempotently(table, *batch_args),
        df.schema,
    )


def append_idempotently(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    if not _is_batch_committed(table, batch_df, batch_id):
        table.append(table.latest(), batch_df, marks={LAST_BATCH: batch_id})


def foreach_batch_sink(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    schema: StructType,
) -> StreamingJob:
    """Build a job that calls `write_batch` on each micro-batch of `deduplicate_changes` output.

    `write_batch` maintains the live table `name`, which has the given `schema`.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    table = warehouse.live(name)
    return StreamingJob(
        writer,
        warehouse.stream(name),
        lambda: read_or_empty(table, schema),
        ROCKSDB_STATE_STORE_CONF,
    )


def read_or_empty(table: Table, schema: StructType) -> DataFrame:
    """Read the table, or return an empty DataFrame if no micro-batch has been committed yet."""
    return (
        table.read()
        if table.latest()
        else table.folder.spark.read.schema(schema).parquet()
    )


def _is_batch_committed(table: Table, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether the micro-batch is already committed to the table.

    If so, it is still evaluated with a no-op write so that Spark commits its state store.
    """
    if is_committed := table.mark(LAST_BATCH) == batch_id:
        batch_df.write.format("noop").mode("overwrite").save()
    return is_committed
