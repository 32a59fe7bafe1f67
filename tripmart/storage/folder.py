"""Path operations and small JSON records on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system (HDFS, an object store, a shared mount)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop(self) -> tuple[Any, Any]:
        """The Hadoop `FileSystem` and `Path` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves identically in every application."""
        file_system, path = self.hadoop
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self.hadoop
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.hadoop
        return file_system.getFileStatus(path).isFile()

    def stamp(self) -> str:
        """Return a fingerprint of the latest modification time and total size, sortable by time."""
        file_system, path = self.hadoop
        last_modified = max(
            (status.getModificationTime() for status in file_system.listStatus(path)),
            default=0,
        )
        return f"{last_modified:015d}-{file_system.getContentSummary(path).getLength()}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self.hadoop
        statuses = file_system.listStatus(path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`. Raise `FileExistsError` if it exists or the rename fails."""
        file_system, path = self.hadoop
        if target.exists() or not file_system.rename(path, target.hadoop[1]):
            raise FileExistsError(f"{target.path} has been written by another job")

    @contextmanager
    def drafted(self) -> Iterator[Folder]:
        """Yield a hidden temporary path to write to, and rename it to this path on success.

        The temporary path is deleted if the write fails or the target exists at commit time.
        """
        temp_location = Folder(
            self.spark, f"{self.path.removesuffix(self.name)}.{uuid.uuid4().hex}.draft"
        )
        try:
            yield temp_location
            temp_location.move_to(self)
        except Exception:
            file_system, path = temp_location.hadoop
            file_system.delete(path, True)
            raise

    def record_names(self) -> list[str]:
        """Return the names of the JSON records in this folder, in ascending order."""
        return [
            name.removesuffix(".json")
            for name in self.names()
            if name.endswith(".json")
        ]

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read the JSON record `name`, or return None if it does not exist."""
        file_system, path = (self / f"{name}.json").hadoop
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_record(self, name: str, record: dict[str, Any]) -> None:
        """Atomically write `record` as a JSON line. Existing records are never overwritten."""
        with (self / f"{name}.json").drafted() as temp_file:
            file_system, path = temp_file.hadoop
            stream = file_system.create(path, False)
            try:
                stream.write(f"{json.dumps(record)}\n".encode())
            finally:
                stream.close()
