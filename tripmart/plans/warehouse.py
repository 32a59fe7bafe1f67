"""The directory layout of a warehouse.

staging/<table>     full loads of the operational tables, plus changes merged since
snapshots/<table>   SCD Type 2 history
mart/<table>        dimensions and facts; the two booking facts are partitioned by travel month
live/<table>        tables updated from change feeds and streams
checked/<table>     bookings split into accepted and quarantined rows
streams/<name>      checkpoints of streaming jobs
inbox/<name>        files landed by backfills for streaming jobs
releases/           manifests of the mart table versions published together
runs/<run>/         the completed steps of each run
alerts/             one JSON line per failure
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import months
from tripmart.plans.journal import RunJournal
from tripmart.storage.folder import Folder
from tripmart.storage.scratch import create_scratch_folder
from tripmart.storage.table import Table, Version

_TABLE_AREAS = ("staging", "snapshots", "mart", "live", "checked")


class Warehouse:
    """The tables and metadata at `location`. Defaults to a new warehouse in scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.root = (
            Folder(spark, location)
            if location
            else create_scratch_folder(spark, "warehouse")
        )
        self.location = self.root.path

    def staging(self, name: str) -> Table:
        return Table(self.root / "staging" / name)

    def snapshots(self, name: str) -> Table:
        return Table(self.root / "snapshots" / name)

    def mart(self, name: str) -> Table:
        return Table(self.root / "mart" / name)

    def live(self, name: str) -> Table:
        return Table(self.root / "live" / name)

    def checked(self, name: str) -> Table:
        return Table(self.root / "checked" / name)

    def stream(self, name: str) -> Folder:
        return self.root / "streams" / name

    def inbox(self, name: str) -> Folder:
        return self.root / "inbox" / name

    def journal(self, run_id: str | None = None, **parameters: str) -> RunJournal:
        """Return the journal for `run_id`, or for a new run. Its alerts include `parameters`."""
        run_id = (
            run_id or f"manual-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        parameters = {"run": run_id, "warehouse": self.location, **parameters}
        return RunJournal(self.root / "runs" / run_id, self.root / "alerts", parameters)

    def alerts(self) -> list[dict[str, Any]]:
        """Return all alerts, oldest first."""
        folder = self.root / "alerts"
        return [folder.read_record(name) for name in folder.record_names()]

    def publish(self, versions: Mapping[str, Version]) -> int:
        """Atomically publish these mart table versions as the release that `star` serves."""
        releases = self.root / "releases"
        release_number = max(map(int, releases.record_names()), default=0) + 1
        releases.create_record(
            f"{release_number:010d}",
            {name: version.number for name, version in versions.items()},
        )
        return release_number

    def has_release(self) -> bool:
        return bool((self.root / "releases").record_names())

    def release(self, back: int = 0) -> dict[str, Version]:
        """Return the table versions of the latest release, or one up to `back` releases earlier."""
        releases = self.root / "releases"
        release_names = releases.record_names()[-1 - back :]
        if not release_names:
            raise FileNotFoundError(
                f"no star schema has been published at {self.location}"
            )
        manifest = releases.read_record(release_names[0])
        return {
            name: self.mart(name).version(number) for name, number in manifest.items()
        }

    def star(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> dict[str, DataFrame]:
        """Return the dimensions and facts of the last completed rebuild, keyed by table name.

        Every rebuild regenerates the surrogate keys, so facts only join correctly to dimensions
        from the same rebuild. Tables from an in-progress or failed rebuild are not served.

        `start_date` and `end_date` filter the facts by travel date. Any report can run on the
        filtered tables.
        """
        return {
            name: months.read(version, start_date, end_date)
            for name, version in self.release().items()
        }

    def superseded(self, keep: int = 2) -> list[str]:
        """List the data folders not referenced by the last `keep` table versions or releases.

        Nothing is deleted, as only their owner knows whether they still have active readers.
        """
        if keep < 1:
            raise ValueError("at least the newest version must be kept")
        released_versions = (
            self.release(back=keep - 1).values() if self.has_release() else []
        )
        pinned = {version.folder.path: version.number for version in released_versions}
        unreferenced = []
        for area in (self.root / name for name in _TABLE_AREAS):
            for table in (Table(area / name) for name in area.names()):
                if latest := table.latest():
                    cutoff = latest.number - keep + 1
                    unreferenced += table.superseded(
                        min(cutoff, pinned.get(table.folder.path, cutoff))
                    )
        return unreferenced
