"""Gap filling and seasonal decomposition (trend, season, weekday) for daily time series.

Each window partition holds a single series, with at most one row per day. Any number of series
can be processed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAY = "full_date"

# Window half-widths, in days, for the local level, seasonality and trend.
LEVEL_DAYS, SEASON_DAYS, TREND_DAYS = 10, 5, 35
HALF_YEAR = 182


def fill_gaps(df: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Add a row for each missing day within a series, with nulls in the value columns."""
    next_date = F.lead(DAY).over(Window.partitionBy(*series_cols).orderBy(DAY))
    value_cols = [name for name in df.columns if name not in (*series_cols, DAY)]
    return (
        df.withColumn("_missing", F.zeroifnull(F.datediff(next_date, DAY) - 1))
        .withColumn("_later", F.explode(F.sequence(F.lit(0), "_missing")))
        .select(
            *series_cols,
            F.date_add(DAY, "_later").alias(DAY),
            *[
                F.when(F.col("_later") == 0, F.col(name)).alias(name)
                for name in value_cols
            ],
        )
    )


def rolling_median(series_cols: Sequence[str], value: Column) -> Column:
    """Return the centred three-week rolling median. A median of 0 marks an inactive period."""
    return _over_centred_window(_median(value), series_cols, LEVEL_DAYS)


def with_expected(
    df: DataFrame,
    series_cols: Sequence[str],
    value: Column,
    output_col: str,
    max_deviation: float = math.inf,
) -> DataFrame:
    """Add the expected `value` for each day: trend plus yearly seasonality plus weekday effect.

    The components are estimated sequentially using medians, so they are robust to outliers. Days
    with a null value are excluded from the fit but still get an expected value, which acts as a
    forecast past the last observation. Pass log values for a multiplicative model.

    The trend would eventually absorb any sustained level shift, so it excludes periods of any
    length whose level is more than `max_deviation` from a robust linear fit of the whole series.
    Inactive periods are excluded from that fit and from the seasonal and weekday estimates.
    """
    series_window = Window.partitionBy(*series_cols)
    date_window = series_window.orderBy(F.unix_date(DAY))
    weekday_window = Window.partitionBy(*series_cols, F.dayofweek(DAY))
    season_window = series_window.orderBy(F.dayofyear(DAY)).rangeBetween(
        -SEASON_DAYS, SEASON_DAYS
    )
    observed, level, weekday, yearly, season, trend = map(
        F.col, ("_observed", "_level", "_weekday", "_yearly", "_season", "_trend")
    )
    growth, deviation, deseasonalised = map(F.col, ("_growth", "_swing", "_lesson"))

    def mask_inactive(column: Column) -> Column:
        return F.when(level != 0, column)

    def active_median(column: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(_median(mask_inactive(column)).over(window))

    year_days = 2 * HALF_YEAR
    return (
        df.withColumn("_observed", value)
        .withColumn("_level", rolling_median(series_cols, observed))
        .withColumn(
            "_yearly",
            _over_centred_window(F.avg(mask_inactive(level)), series_cols, HALF_YEAR),
        )
        .withColumn(
            "_growth",
            (level - F.lag(mask_inactive(level), year_days).over(date_window))
            / year_days,
        )
        .withColumn("_weekday", active_median(observed - level, weekday_window))
        .withColumn(
            "_season", active_median(observed - weekday - yearly, season_window)
        )
        .withColumn(
            "_swing",
            level - season - active_median(growth, series_window) * F.unix_date(DAY),
        )
        .withColumn("_swing", deviation - active_median(deviation, series_window))
        .withColumn(
            "_lesson",
            F.when(F.abs(deviation) <= max_deviation, observed - weekday - season),
        )
        .withColumn(
            "_trend",
            _over_centred_window(_median(deseasonalised), series_cols, TREND_DAYS),
        )
        .withColumn(
            "_trend",
            F.last(F.when(deseasonalised.isNotNull(), trend), True).over(date_window),
        )
        .select(*df.columns, (trend + season + weekday).alias(output_col))
    )


def _over_centred_window(
    aggregate: Column, series_cols: Sequence[str], days: int
) -> Column:
    date_window = Window.partitionBy(*series_cols).orderBy(F.unix_date(DAY))
    return aggregate.over(date_window.rangeBetween(-days, days))


def _median(value: Column) -> Column:
    # Spark's `median` doesn't support window frames, but `percentile` does.
    return F.percentile(value, 0.5)
