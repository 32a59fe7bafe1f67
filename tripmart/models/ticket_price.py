"""Ticket price prediction.

Log fare is modelled as a regression on flight duration, travel class, season and year, plus a
per-airline premium. Tickets with identical attributes are aggregated into one weighted row before
fitting, so training cost is roughly independent of the number of bookings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.analytics.fares import ROUTE_KEYS, with_distance
from tripmart.functions.dates import month_index
from tripmart.functions.text import is_case_variant
from tripmart.functions.timetable import duration_minutes, is_duration
from tripmart.models.linear import fit_linear_expression
from tripmart.operators.lookup import lookup_join
from tripmart.sources.schemas import FLIGHT_BOOKINGS
from tripmart.storage.scratch import materialize, materialize_with_metrics

# Used to impute an unparseable flight duration from the route distance.
CRUISE_KM_PER_MINUTE, GROUND_MINUTES = 13.5, 30
TYPICAL_MINUTES = 240
# The trend feature is clipped to this range, in years relative to the cutoff.
TREND_YEARS = (-20, 2)
# Shrink an airline's premium towards zero by adding this many tickets with no premium.
PRIOR_TICKETS = 5
MAX_PRICE = 2**31

_ATTRIBUTES = ["airline_id", *ROUTE_KEYS, "travel_class", "flight_duration"]


@dataclass(frozen=True)
class PriceModel:
    """A fitted model: an expression for the log fare and a table of airline premiums."""

    log_fare: Column
    premiums: DataFrame
    airports: DataFrame

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add a positive, finite `predicted_price`. Null and unseen values use the baseline."""
        log_price = self.log_fare + F.zeroifnull("premium")
        predicted = F.exp(_clip(log_price, 0, math.log(MAX_PRICE)))
        features_df = lookup_join(
            _with_ticket_features(flights, self.airports), self.premiums, "airline_id"
        )
        return features_df.select(*flights.columns, predicted.alias("predicted_price"))


def fit(flights: DataFrame, airports: DataFrame, cutoff: date) -> PriceModel:
    """Fit the model on tickets with a positive price that depart before `cutoff`."""
    grouped_tickets = (
        flights.filter((F.col("departure_date") < cutoff) & (F.col("price") > 0))
        .groupBy(
            *_ATTRIBUTES, F.trunc("departure_date", "month").alias("departure_date")
        )
        .agg(F.count("*").alias("weight"), F.avg(F.ln("price")).alias("label"))
    )
    train_df, metrics = materialize_with_metrics(
        _with_ticket_features(grouped_tickets, airports), count=F.count("*")
    )

    log_fare = F.lit(0.0)
    if metrics["count"]:
        regression = LinearRegression(solver="normal", regParam=1e-4)
        log_fare = fit_linear_expression(regression, train_df, _features(cutoff))

    residual_sum = F.sum((F.col("label") - log_fare) * F.col("weight"))
    premiums = train_df.groupBy("airline_id").agg(
        (residual_sum / (F.sum("weight") + PRIOR_TICKETS)).alias("premium")
    )
    return PriceModel(log_fare, materialize(premiums), airports)


def score_holdout_bookings(
    flights: DataFrame, airports: DataFrame, cutoff: date
) -> DataFrame:
    """Return the actual and predicted price of each booking that departs on or after `cutoff`."""
    holdout_df = flights.filter(F.col("departure_date") >= cutoff).select(
        *FLIGHT_BOOKINGS.key, *_ATTRIBUTES, "departure_date", "price"
    )
    scored = fit(flights, airports, cutoff).predict(holdout_df)
    return scored.select(*FLIGHT_BOOKINGS.key, "price", "predicted_price")


def _with_ticket_features(tickets: DataFrame, airports: DataFrame) -> DataFrame:
    duration = F.col("flight_duration")
    minutes = F.coalesce(
        F.when(is_duration(duration), duration_minutes(duration)),
        F.col("km") / CRUISE_KM_PER_MINUTE + GROUND_MINUTES,
    )
    return with_distance(tickets, airports).withColumns(
        {
            "length": F.ln(minutes / TYPICAL_MINUTES),
            "month": month_index("departure_date"),
            "business": is_case_variant("business", F.col("travel_class")),
            "economy": is_case_variant("economy", F.col("travel_class")),
        }
    )


def _features(cutoff: date) -> list[Column]:
    log_duration = F.zeroifnull("length")
    month = F.col("month")
    trend = _clip((month - month_index(F.lit(cutoff))) / 12, *TREND_YEARS)
    flags = [F.col("length").isNull(), F.col("business"), F.col("economy")]
    month_dummies = [F.pmod(month, F.lit(12)) == index for index in range(1, 12)]
    return [
        log_duration,
        log_duration**2,
        log_duration**3,
        trend,
        *flags,
        *month_dummies,
    ]


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
