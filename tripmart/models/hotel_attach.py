"""Hotel attach model: predicts which flight trips will also include a hotel booking.

Each trip has a few coarse features derived from its flights. Trips with identical features and
label are aggregated into one weighted row, so the logistic regression iterates over a small table
regardless of the number of trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_or_zero
from tripmart.functions.text import is_case_variant
from tripmart.models.linear import fit_linear_expression
from tripmart.operators.lookup import lookup_join
from tripmart.storage.scratch import materialize, materialize_with_metrics

TRIP_ATTRIBUTES = ["returns", "days_away", "party", "business", "destination"]
# Shrink a destination's target encoding (`appeal`) towards zero by adding this many average trips.
PRIOR_TRIPS = 30


def score_holdout_trips(
    flights: DataFrame, stays: DataFrame, cutoff: date
) -> DataFrame:
    """Return `has_hotel` and `hotel_probability` for trips that start on or after `cutoff`.

    The model is trained only on trips that start before `cutoff`.
    """
    trips = materialize(
        _aggregate_trips(flights)
        .join(
            stays.select("trip_id", F.lit(True).alias("has_hotel")), "trip_id", "left"
        )
        .fillna(False, ["has_hotel"])
    )
    label, weight = F.col("label"), F.col("weight")
    train_df, metrics = materialize_with_metrics(
        trips.filter(F.col("start") < cutoff)
        .groupBy(*TRIP_ATTRIBUTES, F.col("has_hotel").cast("double").alias("label"))
        .agg(F.count("*").alias("weight")),
        trips=sum_or_zero(weight),
        with_hotel=sum_or_zero(weight * label),
    )
    holdout_df = trips.filter(F.col("start") >= cutoff)

    # Fall back to the smoothed base rate unless the training data contains both classes.
    probability = base_rate = F.lit(
        (metrics["with_hotel"] + 1) / (metrics["trips"] + 2)
    )
    if 0 < metrics["with_hotel"] < metrics["trips"]:
        target_encoding = F.sum((label - base_rate) * weight) / (
            F.sum(weight) + PRIOR_TRIPS
        )
        destinations = materialize(
            train_df.groupBy("destination").agg(target_encoding.alias("appeal"))
        )
        regression = LogisticRegression(regParam=1e-3, tol=1e-4)
        log_odds = fit_linear_expression(
            regression, lookup_join(train_df, destinations, "destination"), _features()
        )
        holdout_df = lookup_join(holdout_df, destinations, "destination")
        probability = 1 / (1 + F.exp(-log_odds))
    return holdout_df.select(
        "trip_id", "has_hotel", probability.alias("hotel_probability")
    )


def _features() -> list[Column]:
    indicators = [
        F.col(name) > level for name in ("days_away", "party") for level in range(3)
    ]
    return [F.col("returns"), F.col("business"), F.zeroifnull("appeal"), *indicators]


def _aggregate_trips(flights: DataFrame) -> DataFrame:
    """Aggregate flights to one row per trip, with its `start` date and `TRIP_ATTRIBUTES`."""
    day = F.unix_date("departure_date")
    src = F.col("airport_src")
    dst = F.col("airport_dst")
    time_of_day = F.zeroifnull(F.replace("departure_time", F.lit(":")).try_cast("int"))
    # A fractional day offset that orders legs by time, with a hash as a deterministic tie-breaker.
    offset = (time_of_day + F.pmod(F.xxhash64(src, dst), F.lit(1000)) / 1000) / 1e6
    origin = F.min_by(src, day + offset)
    final_dst = F.max_by(dst, day + offset)
    return_origin = F.max_by(src, day - offset)
    is_round_trip = (origin == final_dst).eqNullSafe(True)
    return flights.groupBy("trip_id").agg(
        F.min("departure_date").alias("start"),
        is_round_trip.alias("returns"),
        F.least(F.max(day) - F.min(day), F.lit(3)).alias("days_away"),
        F.least(F.ceil(F.log2(F.count("*"))), F.lit(3)).alias("party"),
        F.bool_or(is_case_variant("business", F.col("travel_class"))).alias("business"),
        F.when(is_round_trip, return_origin).otherwise(final_dst).alias("destination"),
    )
