"""Exact quantiles per group, without sorting or buffering a group's raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `size` and named, linearly interpolated quantiles of `value_col`.

    Null values are ignored. Rows are counted per value before the shuffle, so the window only
    processes distinct values (prices rather than bookings), which stay few even in large groups.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = value_counts.withColumns(
        {
            "through": F.sum("count").over(running_window),
            "size": F.sum("count").over(group_window),
        }
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("through") > index, F.col(value_col))).cast("double")
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return cumulative_counts.groupBy(*group_cols, "size").agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ]
    )
