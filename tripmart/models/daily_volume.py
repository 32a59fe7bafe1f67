"""Daily booking forecasts and anomaly detection based on trend, seasonality and day of week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.seasonal import fill_gaps, rolling_median, with_expected
from tripmart.plans.bookings import union_bookings, explode_booking_types
from tripmart.storage.scratch import materialize

SERIES_KEY = ["booking_type"]

# For Gaussian noise, the standard deviation is this multiple of the median absolute deviation.
SIGMAS_PER_MAD = 1.4826
# Noise floor for a single booking's price, on the log scale.
MIN_PRICE_NOISE = 0.01
# Log scale. Weeks under half or over twice the long-run level count as anomalies, not trend.
MAX_SEASONAL_AMPLITUDE = 0.7


def forecast(
    flights: DataFrame, hotels: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Fit on data before `start`; return `days` days of actual and forecast bookings per type."""
    day = F.col("full_date")
    horizon = flights.sparkSession.range(days, numPartitions=1).select(
        explode_booking_types(),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"),
        F.lit(0).alias("booked"),
    )
    daily_counts = (
        union_bookings(flights, hotels)
        .filter(day < start + timedelta(days))
        .withColumn("booked", F.lit(1))
        .unionByName(horizon)
        .groupBy(*SERIES_KEY, "full_date")
        .agg(F.sum("booked").alias("actual_bookings"))
    )
    train_log_volume = F.when(day < start, F.log1p("actual_bookings"))
    return (
        with_expected(
            fill_gaps(daily_counts, SERIES_KEY).fillna(0),
            SERIES_KEY,
            train_log_volume,
            "expected",
        )
        .filter(day >= start)
        .select(
            *daily_counts.columns,
            _log_to_count(F.col("expected")).alias("forecast_bookings"),
        )
    )


def detect_anomalies(
    flights: DataFrame, hotels: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each day's actual and expected volume and price, with anomaly scores and flags.

    Scores are robust z-scores of each series' residuals, adjusted for low-volume days being
    noisier than high-volume ones. Price is scored on `typical_price`, the geometric mean of the
    positive prices, so that one mistyped ticket doesn't flag a whole day.

    Both booking types have a row for every day in their combined date range. Expected volume is
    zero outside the period of steady bookings, so an outlier date far from all others doesn't
    cause the days in between to be flagged as outages.
    """
    price = F.col("price")
    daily_stats = (
        union_bookings(flights, hotels, "price")
        .filter(F.col("full_date").isNotNull())
        .groupBy(*SERIES_KEY, "full_date")
        .agg(
            F.count("*").alias("total_bookings"),
            F.avg(price).alias("avg_price"),
            F.count_if(price > 0).alias("paid"),
            F.avg(F.when(price > 0, F.ln(price))).alias("log_price"),
        )
    )
    series = _align_to_calendar(materialize(daily_stats))
    log_volume = F.when(F.col("in_business"), F.log1p("total_bookings"))
    series = with_expected(
        series, SERIES_KEY, log_volume, "usual_volume", MAX_SEASONAL_AMPLITUDE
    )
    series = with_expected(
        series, SERIES_KEY, F.col("log_price"), "usual_price", MAX_SEASONAL_AMPLITUDE
    )

    expected = _log_to_count(F.when(F.col("in_business"), F.col("usual_volume")))
    # The Anscombe transform gives Poisson counts roughly unit variance, regardless of their mean.
    volume_residual = 2 * (
        F.sqrt(F.col("total_bookings") + 3 / 8) - F.sqrt(expected + 3 / 8)
    )
    price_residual = (F.col("log_price") - F.col("usual_price")) * F.sqrt("paid")
    return series.select(
        "full_date",
        "booking_type",
        "total_bookings",
        expected.alias("expected_bookings"),
        _robust_z_score(volume_residual, min_noise=1.0).alias("volume_score"),
        "avg_price",
        F.exp("log_price").alias("typical_price"),
        F.exp("usual_price").alias("expected_price"),
        _robust_z_score(price_residual, MIN_PRICE_NOISE).alias("price_score"),
    ).withColumns(
        {
            f"is_{measure}_anomaly": (F.abs(f"{measure}_score") > threshold).eqNullSafe(
                True
            )
            for measure in ("volume", "price")
        }
    )


def _align_to_calendar(daily_stats: DataFrame) -> DataFrame:
    """Fill missing dates and set `in_business` from the first to last day of steady bookings."""
    day = F.col("full_date")
    date_range = daily_stats.agg(
        F.array_compact(F.array(F.min(day), F.max(day))).alias("ends")
    )
    boundary_dates = date_range.select(
        F.explode(F.array_distinct("ends")).alias("full_date")
    )
    padded = boundary_dates.select(day, explode_booking_types()).join(
        daily_stats, [*SERIES_KEY, "full_date"], "full"
    )

    # An unpartitioned window is safe here, as there are only two rows per day.
    global_window = Window.partitionBy()
    active_day = F.when(F.col("level") > 0, day)
    first_day = F.min(active_day).over(global_window)
    last_day = F.max(active_day).over(global_window)
    return (
        fill_gaps(padded, SERIES_KEY)
        .fillna(0, "total_bookings")
        .withColumn("level", rolling_median(SERIES_KEY, F.col("total_bookings")))
        .withColumn(
            "in_business", F.coalesce(day.between(first_day, last_day), F.lit(True))
        )
    )


def _log_to_count(log_volume: Column) -> Column:
    return F.greatest(F.expm1(log_volume), F.lit(0.0))


def _robust_z_score(residual: Column, min_noise: float) -> Column:
    mad = F.median(F.when(F.col("total_bookings") > 0, F.abs(residual)))
    sigma = SIGMAS_PER_MAD * mad.over(Window.partitionBy(*SERIES_KEY))
    return residual / F.greatest(sigma, F.lit(min_noise))
