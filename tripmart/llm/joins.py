"""Joins for skewed data, where one key (a duplicate cluster or a popular host) may dominate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.llm.columns import unique_column_name
from tripmart.operators.sizing import fits_in_memory
from tripmart.operators.skew import explode_salts, detect_hot_keys, assign_salt


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `left` to `right` ("inner" or "left"), salting hot keys to spread them across tasks.

    The salt is a hash of the `by` columns, which should distinguish rows with the same join key.
    Only the rows of `right` with a hot key are replicated. Null counts as a key. Hot keys are
    detected by sampling `left`, or `keys_from` if given, so that input should be materialized.
    Detection is skipped if `right` can be broadcast.

    The join strategy is left to Spark: near-duplicates compress so well that file sizes don't show
    whether a partition of `right` would fit in a task's memory.
    """
    keys_df = (left if keys_from is None else keys_from).select(*on)
    if fits_in_memory(right) or not (hot_keys := detect_hot_keys(keys_df, on)):
        return left.join(right, list(on), how)
    salt_col = unique_column_name(left, "salt")
    return (
        left.withColumn(salt_col, assign_salt(on, hot_keys, by))
        .join(
            right.withColumn(salt_col, explode_salts(on, hot_keys)),
            [*on, salt_col],
            how,
        )
        .drop(salt_col)
    )
