"""A large merge-on-read table that applies a CDC feed without shuffling the stored data.

Changes are spread across all trips and years, so copy-on-write would rewrite the whole table for
every batch. Instead, the full load is left unchanged and the latest revision of each changed key
is stored separately. Both are bucketed by key, so merges and reads are ordinary joins that
shuffle only the incoming batch. The next full load replaces both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import blocks
from tripmart.operators.changes import (
    IS_DELETED,
    LAST_CHANGE,
    merge_latest_revisions,
    as_initial_revisions,
    get_latest_revisions,
)
from tripmart.session import shuffle_partitions
from tripmart.storage.buckets import BucketSpec
from tripmart.storage.folder import Folder
from tripmart.storage.table import Table, Version

LOADED, CHANGED = "loaded", "changed"


class MergedTable:
    """A table with one row per `key` that merges revisions atomically, in any arrival order.

    `table` may hold an unbucketed full load, as in staging. It is bucketed on the first merge.
    """

    def __init__(self, table: Table, key: Sequence[str]) -> None:
        self.table = table
        self.key = list(key)

    def start(self, df: DataFrame) -> Version:
        """Initialize the table from a full load if it does not already exist."""
        return self.table.latest() or self._store_load(None, as_initial_revisions(df))

    def merge(
        self, revisions: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> Version:
        """Apply the revisions that are newer than the stored revision for their key.

        Table columns missing from `revisions` are set to null in the upserted rows.
        """
        base_version = self.table.current()
        bucket_spec = self._buckets(base_version)
        if (
            _lacks_cdc_columns(base_version)
            or base_version.marks[LOADED] != bucket_spec.count
        ):
            base_version = self._store_load(
                base_version, self._section(base_version, LOADED)
            )
        return self._store(
            base_version, CHANGED, self.merged_changes(revisions), metadata or {}
        )

    def merged_changes(self, revisions: DataFrame) -> DataFrame:
        """Return the latest revision of each changed key, as `merge` would write it."""
        base_version = self.table.current()
        stored_changes = self._section(base_version, CHANGED)
        batch = stored_changes.limit(0).unionByName(revisions, allowMissingColumns=True)
        batch = get_latest_revisions(batch.select(*stored_changes.columns), self.key)
        return merge_latest_revisions(
            stored_changes, self._buckets(base_version).deal(batch), self.key
        )

    def revisions(self) -> DataFrame:
        """Return the latest revision of every key, including tombstones."""
        version = self.table.current()
        changed = self._section(version, CHANGED)
        unchanged = self._section(version, LOADED).join(changed, self.key, "left_anti")
        return changed.unionByName(unchanged)

    def read(self) -> DataFrame:
        """Return non-deleted rows with their `last_change_id`, which is null for unchanged rows."""
        return self.revisions().filter(~F.col(IS_DELETED)).drop(IS_DELETED)

    def rows(self) -> DataFrame:
        """Return non-deleted rows with the schema of the full load."""
        version = self.table.current()
        return (
            version.read()
            if _lacks_cdc_columns(version)
            else self.read().drop(LAST_CHANGE)
        )

    def _section(self, version: Version, section: str) -> DataFrame:
        if _lacks_cdc_columns(version):
            return as_initial_revisions(
                version.read() if section == LOADED else version.read(CHANGED)
            )
        if not (paths := version.paths(section)):
            return version.read(section)
        folder = Folder(version.folder.spark, *paths)
        return BucketSpec(self.key, version.marks[section]).read(folder, version.schema)

    def _buckets(self, base_version: Version | None) -> BucketSpec:
        """Return a bucket spec sized to the highest shuffle partition count of any session so far.

        Every read sorts each bucket, so a large unbucketed load gets more buckets to avoid spills.
        """
        spark = self.table.folder.spark
        unbucketed_row_count = (
            base_version.row_count()
            if base_version and _lacks_cdc_columns(base_version)
            else 0
        )
        min_buckets = max(
            shuffle_partitions(spark),
            blocks.partition_count(spark, unbucketed_row_count),
        )
        return BucketSpec(
            self.key,
            max(min_buckets, base_version.marks.get(LOADED, 0) if base_version else 0),
        )

    def _store_load(self, base_version: Version | None, df: DataFrame) -> Version:
        partitioned_df = self._buckets(base_version).deal_load(
            df, base_version.row_count() if base_version else 0
        )
        return self._store(base_version, LOADED, partitioned_df, {})

    def _store(
        self,
        base_version: Version | None,
        section: str,
        df: DataFrame,
        metadata: Mapping[str, Any],
    ) -> Version:
        """Overwrite one section and record its bucket count in the metadata, keyed by section name."""
        bucket_spec = self._buckets(base_version)
        return self.table.write(
            base_version,
            df,
            {section: F.lit(True)},
            keep={LOADED, CHANGED} - {section},
            marks={**metadata, section: bucket_spec.count},
            save=bucket_spec.save,
        )


def _lacks_cdc_columns(version: Version) -> bool:
    return IS_DELETED not in version.columns or LAST_CHANGE not in version.columns
