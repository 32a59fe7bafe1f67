"""Apply a CDC feed of inserts, updates and deletes that may be late, duplicated or out of order.

Each change is converted to a revision: the row's columns plus `last_change_id` and `is_deleted`.
For each key, the revision with the highest `last_change_id` wins. This rule is idempotent and
order-independent, provided deletes are retained as tombstones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators import blocks
from tripmart.operators.sampling import TableSampler
from tripmart.operators.sizing import fits_in_memory

LAST_CHANGE = "last_change_id"
IS_DELETED = "is_deleted"
BATCH = "batch"


def as_initial_revisions(snapshot: DataFrame) -> DataFrame:
    """Convert a full snapshot to initial revisions, which any change supersedes."""
    return snapshot.withColumns(
        {LAST_CHANGE: F.lit(None).cast("bigint"), IS_DELETED: F.lit(False)}
    )


def revisions(changes: DataFrame) -> DataFrame:
    """Convert a change feed to revisions. Every change type but 'delete' is a full-row upsert."""
    return changes.withColumns(
        {LAST_CHANGE: F.col("change_id"), IS_DELETED: F.col("change_type") == "delete"}
    ).drop("change_id", "change_type", "changed_at", "received_at")


def get_latest_revisions(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest revision per key, using map-side aggregation to reduce the shuffle."""
    return (
        candidates.groupBy(*key)
        .agg(F.max(_revision_struct(candidates, key)).alias("_winner"))
        .select(
            *[name if name in key else f"_winner.{name}" for name in candidates.columns]
        )
    )


def get_effective_revisions(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `incoming` revisions that take effect when applied to `existing` in `batch` order.

    Each includes the revision it replaces as the `before` struct, which is null for a new key.
    All batches are resolved in one pass, using a window with one row per key and batch.
    """
    affected = existing.join(incoming.select(*key).distinct(), list(key), "left_semi")
    candidates = get_latest_revisions(
        incoming.unionByName(affected, allowMissingColumns=True), [*key, BATCH]
    )

    batch_window = Window.partitionBy(*key).orderBy(F.asc_nulls_first(BATCH))
    previous_revision = F.max(_revision_struct(candidates, [*key, BATCH])).over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_change_id = F.col("before")[LAST_CHANGE]
    return candidates.withColumn("before", previous_revision).filter(
        F.col(BATCH).isNotNull()
        & (previous_change_id.isNull() | (F.col(LAST_CHANGE) > previous_change_id))
    )


def upsert_revisions(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert the latest `incoming` revision per key into `existing`, always replacing a match.

    The result has the columns of `existing`.
    """
    changed_keys = incoming.select(*key)
    sampler = TableSampler(existing)
    if fits_in_memory(changed_keys) or not blocks.should_use_blocks_for_sample(sampler):
        unchanged = existing.join(changed_keys.distinct(), list(key), "left_anti")
    else:
        partially_deduped_keys = blocks.partial_group_counts(changed_keys).drop("count")
        unchanged = blocks.join(
            existing,
            partially_deduped_keys,
            key,
            "left_anti",
            sampler.total + changed_keys.count(),
        )
    return get_latest_revisions(incoming.select(*existing.columns), key).unionByName(
        unchanged
    )


def merge_latest_revisions(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge two tables that each have one revision per key, keeping the later revision."""
    old = existing.select(*key, _revision_struct(existing, key).alias("_old"))
    new = incoming.select(*key, _revision_struct(existing, key).alias("_new"))
    return (
        old.join(new, list(key), "full")
        .withColumn("_winner", F.greatest("_old", "_new"))
        .select(
            *[name if name in key else f"_winner.{name}" for name in existing.columns]
        )
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply all `changes` to `snapshot` and return the resulting table."""
    merged = upsert_revisions(as_initial_revisions(snapshot), revisions(changes), key)
    return merged.filter(~F.col(IS_DELETED)).select(*snapshot.columns)


def _revision_struct(df: DataFrame, key: Sequence[str]) -> Column:
    """Pack a revision's non-key columns into a struct that sorts by `last_change_id` first."""
    value_cols = [name for name in df.columns if name not in (*key, LAST_CHANGE)]
    return F.struct(LAST_CHANGE, *value_cols)
