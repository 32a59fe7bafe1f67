"""Working space under `spark.checkpoint.dir`, which every executor can reach and outlive."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.column import Column

from tripmart.session import changed_settings
from tripmart.storage.folder import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = Folder(spark, _shared_root(spark)) / f"tripmart-{label}-{uuid.uuid4().hex}"
    file_system, path = folder.hadoop
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, which determine whether downstream joins broadcast the result.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "step"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    return _store_with_metrics(rows, materialize, metrics)


class ScratchTables:
    """A context manager that stores intermediate tables and deletes them on exit.

    DataFrames used after exit must not depend on these tables, so write them with `result`. A
    table's shuffle files are cleaned up as soon as it is written. `settings` apply to each write.
    """

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._settings = {**_SHUFFLE_CLEANUP_CONF, **(settings or {})}
        self._tables: list[tuple[DataFrame, Folder]] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_only()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as an intermediate table that is deleted when the context exits."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        with changed_settings(rows.sparkSession, self._settings):
            table = _write_and_read_back(rows, folder)
        self._tables.append((table, folder))
        return table

    def store_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        return _store_with_metrics(rows, self.store, metrics)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that remains readable after the context exits."""
        table = self.store(rows)
        self._tables.pop()
        return table

    def keep_only(self, *retained_tables: DataFrame) -> None:
        """Delete all intermediate tables stored so far, except `retained_tables`."""
        tables, self._tables = self._tables, []
        for table, folder in tables:
            if any(table is retained for retained in retained_tables):
                self._tables.append((table, folder))
            else:
                file_system, path = folder.hadoop
                file_system.delete(path, True)


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_with_metrics(
    rows: DataFrame,
    store_fn: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return store_fn(rows.observe(observation, *metric_exprs)), observation.get


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()
