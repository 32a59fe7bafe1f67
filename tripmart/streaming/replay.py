"""Backfill a streaming job by replaying exported tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import timestamp_ntz_literal
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources.feeds import extract_times
from tripmart.sources.parquet import read_table, table_path
from tripmart.sources.schemas import DECLARED_TABLES
from tripmart.storage.folder import Folder
from tripmart.streaming.inputs import BACKFILL, StreamInput
from tripmart.streaming.stream import StreamingJob

REPLAY_BATCHES = 3


def replay(
    warehouse: Warehouse,
    source_dir: str,
    build_job: Callable[..., StreamingJob],
    tables: Sequence[str],
    columns: Sequence[str] | None = None,
    **job_kwargs,
) -> DataFrame:
    """Replay `tables` through `build_job(warehouse, *feeds, **job_kwargs)` and return its output.

    Each call processes all exported data that the job hasn't seen yet, so it also resumes an
    interrupted replay. `columns` lists the columns that the job reads (all by default).
    """
    sources = [ReplaySource(warehouse, source_dir, name, columns) for name in tables]
    job = build_job(warehouse, *[source.open for source in sources], **job_kwargs)
    run_concurrently(warehouse.spark, *[source.take_new_rows for source in sources])
    while True:
        has_pending = [source.land() for source in sources]
        job.catch_up()
        if not any(has_pending):
            return job.read()


class ReplaySource:
    """A streaming source that replays an exported table in several micro-batches.

    A folder is streamed in place, regardless of its file count. Spark can't stream a single-file
    table, so its rows are staged in the warehouse inbox as batches that are published one at a
    time. If that table changes, rows with new keys are staged and published in the same way.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source_dir: str,
        name: str,
        columns: Sequence[str] | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._table = DECLARED_TABLES[name]
        self._source = Folder(warehouse.spark, table_path(source_dir, name))
        self._unread = set(self._table.attributes).difference(
            columns or self._table.columns
        )
        self._rows = read_table(warehouse.spark, source_dir, name)
        self._inbox: Folder | None = None

    def open(self, job_name: str) -> DataFrame:
        open_backfill = partial(
            StreamInput(self._warehouse, job_name, self._table).open, BACKFILL
        )
        inbox = self._warehouse.inbox(job_name) / self._table.name
        if self._source.is_file() or inbox.exists():
            self._inbox = inbox
            return open_backfill(inbox / "landed-*", max_files=None)
        max_files = math.ceil(len(self._rows.inputFiles()) / REPLAY_BATCHES)
        return open_backfill(
            self._source, max_files if self._can_go_file_by_file() else None
        )

    def take_new_rows(self) -> None:
        """Stage batches of rows whose keys aren't in the inbox, unless the source is unchanged."""
        if (
            not self._inbox
            or (staging_dir := self._inbox / f"cut-{self._source.stamp()}").exists()
        ):
            return
        df, key_cols = self._rows, list(self._table.key)
        published_dirs = [
            self._inbox / name
            for name in self._inbox.names()
            if name.startswith("landed-")
        ]
        if existing_paths := [
            batch_dir.path for batch_dir in published_dirs + self._waiting()
        ]:
            existing_df = self._warehouse.spark.read.schema(self._table.schema).parquet(
                *existing_paths
            )
            df = df.join(
                existing_df.select(*key_cols).distinct(), key_cols, "left_anti"
            )

        bucket = F.pmod(F.xxhash64(*key_cols), F.lit(REPLAY_BATCHES))
        df = df.withColumn(
            "delivery",
            _assign_extract_batch(df, bucket) if self._is_ordered() else bucket,
        )
        with staging_dir.drafted() as temp_dir:
            df.drop(*self._unread).write.partitionBy("delivery").parquet(temp_dir.path)

    def land(self) -> bool:
        """Atomically publish the next staged batch and return whether more are pending."""
        pending_dirs = self._waiting() if self._inbox else []
        if pending_dirs:
            pending_dirs[0].move_to(self._inbox / f"landed-{len(self._inbox.names())}")
        return len(pending_dirs) > 1

    def _waiting(self) -> list[Folder]:
        staging_dirs = [
            self._inbox / name
            for name in self._inbox.names()
            if name.startswith("cut-")
        ]
        return [
            folder / name
            for folder in staging_dirs
            for name in folder.names()
            if name.startswith("delivery=")
        ]

    def _is_ordered(self) -> bool:
        return "extracted_at" in self._table.key

    def _can_go_file_by_file(self) -> bool:
        """Return whether the files can be split across micro-batches without reordering extracts.

        No file may contain a later extract run than a file modified at the same time or after it.
        """
        if not self._is_ordered():
            return True
        modified_at = F.unix_millis("_metadata.file_modification_time").alias("age")
        file_stats_df = self._rows.groupBy("_metadata.file_path", modified_at).agg(
            F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last")
        )
        # The window holds one row per file, in the worst-case order that Spark could read them.
        window = Window.orderBy("age", F.desc("last"), F.desc("first"))
        latest_prior_run = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            file_stats_df.withColumn("latest", latest_prior_run)
            .filter("latest > first")
            .isEmpty()
        )


def _assign_extract_batch(extracts_df: DataFrame, bucket: Column) -> Column:
    """Assign (extract run, hash bucket) pairs evenly to replay batches in chronological order."""
    runs = extract_times(extracts_df)
    extracted_at = F.col("extracted_at")
    boundaries = [
        divmod(batch_idx * len(runs), REPLAY_BATCHES)
        for batch_idx in range(1, REPLAY_BATCHES)
        if runs
    ]
    boundary_conditions = [
        (extracted_at > timestamp_ntz_literal(runs[run_idx]))
        | (
            (extracted_at == timestamp_ntz_literal(runs[run_idx]))
            & (bucket >= first_bucket)
        )
        for run_idx, first_bucket in boundaries
    ]
    return sum((condition.cast("int") for condition in boundary_conditions), F.lit(0))
