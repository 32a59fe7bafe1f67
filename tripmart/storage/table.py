"""Versioned Parquet tables with atomic commits.

A write puts its files in a new folder and then commits one small log record listing the folders
that make up the table. Readers use the latest record, so they never see a partial write, a failed
write leaves the table unchanged, and a job can read the same table that it is overwriting.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.session import with_isolated_session
from tripmart.storage.folder import Folder

_SECTION = "_section"

# Writes a DataFrame as Parquet to a new folder at the given path.
Save = Callable[[DataFrame, str], None]


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for table files. Uses zstd to save space, as old versions stay on disk."""
    return rows.write.option("compression", "zstd")


class WriteRejectedError(ValueError):
    """Raised when rows violate a table constraint. The table is left unchanged."""


@dataclass(frozen=True)
class Part:
    """The data that `version` wrote to one section. `path` is relative to the table folder."""

    section: str
    path: str
    rows: int
    version: int


@dataclass(frozen=True)
class Version:
    """An immutable snapshot of a table after one commit.

    Rows are partitioned into named sections, so a later write can reuse some sections without
    copying them. `marks` holds the writer's progress markers, committed atomically with the rows.
    """

    folder: Folder
    number: int
    schema: StructType
    parts: list[Part]
    marks: dict[str, Any]

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def read(self, *sections: str) -> DataFrame:
        """Read the given sections (all by default)."""
        return self._read(self._parts_of(sections))

    def added(self) -> DataFrame:
        """Read the rows written by this version, excluding those carried over."""
        return self._read([part for part in self.parts if part.version == self.number])

    def row_count(self, *sections: str) -> int:
        """Return the number of rows in the given sections (all by default)."""
        return sum(part.rows for part in self._parts_of(sections))

    def paths(self, *sections: str) -> list[str]:
        """Return the Parquet folder paths of the given sections (all by default)."""
        return self._paths(self._parts_of(sections))

    def _parts_of(self, sections: tuple[str, ...]) -> list[Part]:
        return [part for part in self.parts if not sections or part.section in sections]

    def _paths(self, parts: list[Part]) -> list[str]:
        return [(self.folder / part.path).path for part in parts]

    def _read(self, parts: list[Part]) -> DataFrame:
        df = self.folder.spark.read.schema(self.schema).parquet(*self._paths(parts))
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
        return df if parts else df.limit(0)


class Table:
    """A versioned table that supports one writer at a time and any number of readers."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.name = folder.name
        self._log = folder / "_versions"
        self._newest_seen: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest version, or None if the table has never been written."""
        if self._newest_seen:
            number = self._newest_seen.number + 1
        else:
            number = max(map(int, self._log.record_names()), default=1)
        while next_version := self.version(number):
            self._newest_seen, number = next_version, number + 1
        return self._newest_seen

    def version(self, number: int) -> Version | None:
        """Return version `number`, or None if it does not exist."""
        record = self._log.read_record(f"{number:010d}")
        if record is None:
            return None
        schema = StructType.fromJson(record["schema"])
        parts = [Part(**part) for part in record["parts"]]
        return Version(self.folder, number, schema, parts, record["marks"])

    def current(self) -> Version:
        """Return the latest version, raising `FileNotFoundError` if the table does not exist."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        return version

    def read(self, *sections: str) -> DataFrame:
        """Read the current snapshot; later writes don't affect the result."""
        return self.current().read(*sections)

    def mark(self, name: str) -> Any:
        """Return the latest value of the progress marker `name`, or None if it is unset."""
        version = self.latest()
        return version.marks.get(name) if version else None

    def superseded(self, oldest_kept: int) -> list[str]:
        """List the data folders referenced only by versions before `oldest_kept`."""
        if oldest_kept <= 1:
            return []
        *older_paths, retained_paths = (
            self.version(number).paths() for number in range(1, oldest_kept + 1)
        )
        unreferenced = set().union(*older_paths).difference(retained_paths)
        return sorted(
            path for path in unreferenced if Folder(self.folder.spark, path).exists()
        )

    def append(
        self,
        base: Version | None,
        rows: DataFrame,
        *,
        marks: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit a new version that appends `rows` to `base`."""
        return self.write(base, rows, {"all": F.lit(True)}, keep=["all"], marks=marks)

    def replace(
        self,
        rows: DataFrame,
        *,
        reject: Mapping[str, Column] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> Version:
        """Overwrite the table with `rows`, creating it if it does not exist."""
        return self.write(
            self.latest(), rows, {"all": F.lit(True)}, reject=reject, marks=marks
        )

    def write(
        self,
        base: Version | None,
        rows: DataFrame,
        sections: Mapping[str, Column],
        *,
        keep: Iterable[str] = (),
        reject: Mapping[str, Column] | None = None,
        marks: Mapping[str, Any] | None = None,
        save: Save = lambda rows, path: writer(rows).parquet(path),
    ) -> Version:
        """Commit the version after `base`, containing `rows` and the `keep` sections of `base`.

        Each row goes to the first of `sections` whose condition it matches, defaulting to the last.
        `reject` maps rule names to conditions matching invalid rows. Violations are counted during
        the write, and any violation rolls it back. If another writer has committed since `base`,
        `FileExistsError` is raised to prevent a lost update.
        `save` controls the file layout of a single-section write.
        """
        number = base.number + 1 if base else 1
        data_dir = self.folder / f"data-{uuid.uuid4().hex}"
        try:
            counts = self._write_files(data_dir, rows, sections, reject or {}, save)
        except Exception:
            _delete_uncommitted(data_dir)
            raise

        parts = [part for part in base.parts if part.section in keep] if base else []
        parts += [
            Part(name, f"{data_dir.name}/{_SECTION}={name}", counts[name], number)
            for name in sections
            if counts[name]
        ]
        marks = {**(base.marks if base else {}), **(marks or {})}
        record = {
            "schema": rows.schema.jsonValue(),
            "parts": [*map(asdict, parts)],
            "marks": marks,
        }
        try:
            self._log.create_record(f"{number:010d}", record)
        except FileExistsError:
            _delete_uncommitted(data_dir)
            raise
        self._newest_seen = Version(self.folder, number, rows.schema, parts, marks)
        return self._newest_seen

    def _write_files(
        self,
        data_dir: Folder,
        rows: DataFrame,
        sections: Mapping[str, Column],
        reject: Mapping[str, Column],
        save: Save,
    ) -> dict[str, int]:
        """Write the rows, count them per section and validate constraints in a single pass."""
        *other_sections, default_section = sections
        section = F.coalesce(
            *[F.when(sections[name], name) for name in other_sections],
            F.lit(default_section),
        )
        if other_sections:
            # Allow more concurrent file writers than sections; otherwise each task sorts its rows.
            writer_conf = {
                "spark.sql.maxConcurrentOutputFileWriters": str(len(sections) + 1)
            }
            rows = with_isolated_session(rows, writer_conf)

        observation = Observation()
        conditions = {**{name: section == name for name in sections}, **reject}
        rows = rows.observe(
            observation, *[F.count_if(c).alias(n) for n, c in conditions.items()]
        )
        if other_sections:
            writer(rows.withColumn(_SECTION, section)).partitionBy(_SECTION).parquet(
                data_dir.path
            )
        else:
            save(rows, (data_dir / f"{_SECTION}={default_section}").path)

        counts = observation.get
        if violations := [
            f"{counts[rule]} row(s) with {rule}" for rule in reject if counts[rule]
        ]:
            raise WriteRejectedError(f"{self.name}: {'; '.join(violations)}")
        return counts


def _delete_uncommitted(data_dir: Folder) -> None:
    """Delete the data folder of an uncommitted write, which no version references."""
    file_system, path = data_dir.hadoop
    file_system.delete(path, True)
