"""As-of joins: match each row to the version of its key that was valid at the row's timestamp.

A range join compares a row with every version of its key, which is fastest for short histories.
But a hot key that changes in every run, such as a travel agency, would cost O(rows * versions),
so long histories are instead unioned with the rows, sorted by time and forward-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.history import VALID_FROM, VALID_TO, history_window
from tripmart.operators.lookup import lookup_join
from tripmart.operators.skew import explode_salts, detect_hot_keys, assign_salt
from tripmart.storage.scratch import materialize_with_metrics

MAX_VERSIONS_COMPARED = 32


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    at: Column,
    how: str = "left",
) -> DataFrame:
    """Join `rows` ("left" or "inner") to the attributes of the version valid at time `at`.

    A key's `versions` must be contiguous, with the last one open-ended. The first is treated as
    having no lower bound, so a row is unmatched only if its time is null or its key is unknown.
    """
    attributes = [
        name for name in versions.columns if name not in (*key, VALID_FROM, VALID_TO)
    ]
    periods, metrics = materialize_with_metrics(
        versions.dropna(subset=list(key)).select(
            *key,
            *attributes,
            F.row_number().over(history_window(key)).alias("_version"),
            F.lag(VALID_TO).over(history_window(key)).alias("_since"),
            F.col(VALID_TO).alias("_until"),
        ),
        longest=F.zeroifnull(F.max("_version")),
    )
    join_fn = (
        _as_of_range_join
        if metrics["longest"] <= MAX_VERSIONS_COMPARED
        else _as_of_forward_fill
    )
    return join_fn(rows, periods, key, at, how).select(*rows.columns, *attributes)


def _as_of_range_join(
    rows: DataFrame, periods: DataFrame, key: Sequence[str], at: Column, how: str
) -> DataFrame:
    start, end = F.col("_since"), F.col("_until")
    in_range = (
        at.isNotNull() & (start.isNull() | (start <= at)) & (end.isNull() | (at < end))
    )
    return lookup_join(rows, periods, key, how, in_range)


def _as_of_forward_fill(
    rows: DataFrame, periods: DataFrame, key: Sequence[str], at: Column, how: str
) -> DataFrame:
    """Forward-fill each version onto subsequent rows, salting hot keys to distribute the sort."""
    hot_keys = detect_hot_keys(rows, key)
    fill_cols = [
        name for name in periods.columns if name not in (*key, "_since", "_until")
    ]
    version_starts = periods.select(
        *key,
        explode_salts(key, hot_keys).alias("_salt"),
        F.col("_since").alias("_at"),
        F.lit(False).alias("_is_row"),
        F.struct(*fill_cols).alias("_found"),
    )
    salted_rows = rows.withColumns(
        {
            "_salt": assign_salt(key, hot_keys, rows.columns),
            "_at": at,
            "_is_row": F.lit(True),
        }
    )

    window = Window.partitionBy(*key, "_salt").orderBy(
        F.asc_nulls_first("_at"), "_is_row"
    )
    latest_version = F.last("_found", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        salted_rows.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_found", F.when(F.col("_at").isNotNull(), latest_version))
        .filter("_is_row")
        .select(*rows.columns, "_found.*")
    )
    return matched if how == "left" else matched.filter(F.col("_version").isNotNull())
