"""Build SCD Type 2 history from repeated observations of an entity.

An observation is a row with the entity's key, its attributes and `valid_from`, the time it was
observed. Attributes are compared as stored, using null-safe equality. An entity with no new
observation keeps its current version, and exact duplicates count as one observation.

All windows here share one shuffle and one sort. Excluding duplicates, they hold one row per key
per run, however many rows the key has elsewhere; see `deduplicate_if_skewed` for duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.dates import timestamp_ntz_literal

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def build_scd2_versions(
    observations: DataFrame, key_cols: Sequence[str], unique: bool = False
) -> DataFrame:
    """Keep the observations that start a version and add `valid_to` (null for open versions).

    Observations with the same key and timestamp conflict if they differ, or always if `unique` is
    set. A conflict produces a zero-length version, which the caller can detect and reject.
    """
    state = F.struct(*_attribute_columns(observations, key_cols))
    window = history_window(key_cols)
    has_changed = ~state.eqNullSafe(F.lag(state).over(window))
    has_same_timestamp = F.col(VALID_FROM) == F.lag(VALID_FROM).over(window)
    is_conflict = has_same_timestamp if unique else has_same_timestamp & has_changed
    valid_to = F.when(F.col("_clash"), F.col(VALID_FROM)).otherwise(
        F.lead(VALID_FROM).over(window)
    )
    return (
        observations.withColumns({"_differs": has_changed, "_clash": is_conflict})
        .filter(F.col("_differs") | F.col("_clash"))
        .select(*observations.columns, valid_to.alias(VALID_TO))
    )


def union_new_observations(
    open_versions: DataFrame, observations: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Union the observations that started `open_versions` with any newer `observations`.

    Observations at or before the start of their key's open version are dropped, so closed
    versions never change and reapplying the same observations is idempotent.
    """
    columns = observations.columns
    existing = open_versions.select(*columns, F.col(VALID_FROM).alias("_opened"))
    window = history_window(key_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_stale = F.col("_opened").isNull() & (
        F.col(VALID_FROM) <= F.max("_opened").over(window)
    )
    return (
        existing.unionByName(observations, allowMissingColumns=True)
        .withColumn("_stale", is_stale.eqNullSafe(True))
        .filter(~F.col("_stale"))
        .select(*columns)
    )


def changes(
    observations: DataFrame, key_cols: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Return the versions that start after `cutoff`.

    Each row has the key columns, `valid_from`, `change_kind` and `changed_columns`.
    """
    attributes = _attribute_columns(observations, key_cols)
    state = F.struct(*attributes)
    previous = F.col("_before")
    changed_columns = F.concat_ws(
        ",",
        *[F.when(~F.col(name).eqNullSafe(previous[name]), name) for name in attributes],
    )
    return (
        observations.withColumn("_before", F.lag(state).over(history_window(key_cols)))
        .filter(
            (F.col(VALID_FROM) > timestamp_ntz_literal(cutoff))
            & ~state.eqNullSafe(previous)
        )
        .select(
            *key_cols,
            VALID_FROM,
            F.when(previous.isNull(), "new").otherwise("changed").alias("change_kind"),
            F.when(previous.isNotNull(), changed_columns).alias("changed_columns"),
        )
    )


def history_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window over each entity's observations or versions, oldest first."""
    return Window.partitionBy(*key_cols).orderBy(VALID_FROM)


def _attribute_columns(observations: DataFrame, key_cols: Sequence[str]) -> list[str]:
    return [
        name for name in observations.columns if name not in (*key_cols, VALID_FROM)
    ]
