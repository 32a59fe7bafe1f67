"""A checkpointed streaming job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.session import changed_settings
from tripmart.storage.folder import Folder

# Takes a job name and returns the streaming DataFrame for one input table.
Feed = Callable[[str], DataFrame]

# Jobs that track individual CDC events have large state. RocksDB keeps it on disk rather than on
# the heap, and changelog checkpointing saves only each micro-batch's updates.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that resumes from `checkpoint` each time it starts.

    `read` returns the current contents of its output table. `settings` supplies defaults for Spark
    configs that the session hasn't set. State is partitioned by the session's shuffle partition
    count, which Spark fixes permanently on the first run.
    """

    writer: DataStreamWriter
    checkpoint: Folder
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> StreamingQuery:
        """Process all available input and return the terminated query with its progress."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        return query

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new input every `interval`."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.checkpoint.spark
        # A query copies the session config on start, so the overrides are only needed until then.
        with _START_LOCK:
            settings = {
                key: spark.conf.get(key, value) for key, value in self.settings.items()
            }
            with changed_settings(spark, settings):
                return self.writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint.path
                )
