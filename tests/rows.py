"""Helpers for building small test tables. Rows are dictionaries, and omitted columns are null."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.operators import blocks, ranges, sizing
from tripmart.session import changed_settings
from tripmart.sources.schemas import DECLARED_TABLES
from tripmart.storage.scratch import materialize


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DECLARED_TABLES[table_name].schema.toNullable())
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the declared schema of `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write every declared table to Parquet. Tables not in `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in DECLARED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(
    export_dir: str, table_name: str, columns: list[str] | None = None
) -> list[dict]:
    return pq.read_table(
        f"{export_dir}/{table_name}.parquet", columns=columns
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_scans(df: DataFrame) -> tuple[int, int]:
    """Return the number of file scans feeding an exchange before any join, and the total scans."""
    ancestors: dict[int, str] = {}
    scan_consumers = []
    for line in get_physical_plan(df).splitlines():
        node = line.lstrip(" :+-")
        ancestors = {
            depth: name
            for depth, name in ancestors.items()
            if depth < len(line) - len(node)
        }
        if "FileScan" in node:
            scan_consumers.append(ancestors[max(ancestors)] if ancestors else "")
        elif "Exchange" in node or "Join" in node:
            ancestors[len(line) - len(node)] = node
    return sum("Exchange" in node for node in scan_consumers), len(scan_consumers)


@contextmanager
def planned_as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: no broadcasts and many range partitions."""
    with (
        mock.patch.object(sizing, "TINY_BYTES", 1),
        mock.patch.object(ranges, "MIN_ROWS_PER_RANGE", 3),
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


@contextmanager
def shuffled_in_blocks(spark: SparkSession) -> Iterator[None]:
    """Like `planned_as_if_large`, but also force the block shuffle used for very large tables."""
    with (
        planned_as_if_large(spark),
        mock.patch.object(blocks, "MIN_ROWS", 1),
        mock.patch.object(blocks, "MIN_ROWS_PER_PARTITION", 3),
    ):
        yield


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run `action` and sum a task metric, such as `shuffleWriteBytes`, over all of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def generate_flight_bookings(spark: SparkSession, num_rows: int) -> DataFrame:
    """Materialize bookings with 100 seats per trip, one trip per day and up to 1,000 customers."""
    trip_id = F.floor(F.col("id") / 100)
    bookings_df = spark.range(num_rows, numPartitions=2).select(
        trip_id.alias("trip_id"),
        F.lit("A1").alias("flight_number"),
        F.format_string("%02d", F.col("id") % 100).alias("seat_number"),
        (trip_id % 1_000).alias("customer_id"),
        F.date_from_unix_date(trip_id.cast("int")).alias("departure_date"),
        F.lit(120).alias("price"),
    )
    empty_df = make_df(spark, "flight_bookings", [])
    return materialize(empty_df.unionByName(bookings_df, allowMissingColumns=True))
