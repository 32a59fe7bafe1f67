"""File sources for streaming jobs.

Each input table has two source folders: one for the backfill and one for live files. A job always
reads both, so its checkpoint stays compatible in either mode. Each location is pinned on first
use; until then, that source is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.plans.warehouse import Warehouse
from tripmart.sources.schemas import SourceTable
from tripmart.storage.folder import Folder

BACKFILL, LIVE = "backfill", "live"
MAX_FILES_PER_BATCH = 2_000


class StreamInput:
    """The backfill and live sources for one input table of a streaming job."""

    def __init__(self, warehouse: Warehouse, job_name: str, table: SourceTable) -> None:
        self.table = table
        self._records = warehouse.stream(job_name) / "inputs" / table.name

    def location(self, role: str) -> str | None:
        record = self._records.read_record(role)
        return record and record["location"]

    def open(
        self, role: str, folder: Folder, max_files: int | None = MAX_FILES_PER_BATCH
    ) -> DataFrame:
        """Register `folder` for `role` and return the union of the backfill and live streams.

        Each micro-batch reads up to `max_files` files from `folder`, oldest first (all if None).
        """
        if self.location(role) is None:
            self._records.create_record(role, {"location": folder.absolute()})
        elif self.location(role) != folder.absolute():
            raise ValueError(
                f"the {role} input {self.table.name} is at {self.location(role)}"
            )
        backfill_df, live_df = (
            (
                self._read(folder, max_files)
                if source_role == role
                else self._read(self._earlier(source_role))
            )
            for source_role in (BACKFILL, LIVE)
        )
        return backfill_df.union(live_df)

    def _earlier(self, role: str) -> Folder:
        """Return the folder registered for `role`, or a glob matching nothing if there is none."""
        if location := self.location(role):
            folder = Folder(self._records.spark, location)
            if "*" in folder.name or folder.exists():
                return folder
        return self._records / f"no-{role}-*"

    def _read(self, folder: Folder, max_files: int | None = None) -> DataFrame:
        reader = folder.spark.readStream.schema(self.table.schema)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option(
                "maxFilesPerTrigger", min(max_files, MAX_FILES_PER_BATCH)
            )
        return reader.parquet(folder.absolute())
