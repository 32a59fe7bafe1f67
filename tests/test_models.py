"""Verify that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import planted_rows
from tests.compare import assert_same_rows
from tests.rows import make_df, read_rows, values, write_export
from tripmart.models import CUTOFF, daily_volume, hotel_attach, jobs, ticket_price
from tripmart.sources.parquet import read_tables


@pytest.fixture(scope="module")
def planted_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("planted"), **planted_rows.tables())


@pytest.fixture
def export(request, data_dir):
    """Return the path of a sample export (e.g. "sf0.01") or a generated one ("odd", "planted")."""
    if request.param.startswith("sf"):
        return str(data_dir / request.param)
    return request.getfixturevalue(f"{request.param}_export")


def parametrize_exports(*names):
    return pytest.mark.parametrize("export", names, indirect=True)


def as_pandas(df):
    return df.toArrow().to_pandas()


@parametrize_exports("planted", "sf0.01")
def test_price_model_beats_median_baseline(spark, export):
    flights_pdf = pd.read_parquet(f"{export}/flight_bookings.parquet")
    flights_pdf = flights_pdf.dropna(subset="departure_date")
    median = flights_pdf[
        (flights_pdf.departure_date < CUTOFF) & (flights_pdf.price > 0)
    ].price.median()
    scored_pdf = as_pandas(jobs.ticket_price_model(spark, export)).query("price > 0")
    mae = (scored_pdf.price - scored_pdf.predicted_price).abs().mean()
    assert mae <= 0.7 * (scored_pdf.price - median).abs().mean()


def test_price_model_scores_all_holdout_bookings_without_leakage(spark, odd_export):
    flights_df, airports_df = read_tables(
        spark, odd_export, "flight_bookings", "airports"
    )
    is_holdout = F.col("departure_date") >= CUTOFF
    repriced_df = flights_df.withColumn(
        "price", F.when(is_holdout, 1).otherwise(F.col("price"))
    )
    original, perturbed = (
        ticket_price.score_holdout_bookings(df, airports_df, CUTOFF)
        .drop("price")
        .collect()
        for df in (flights_df, repriced_df)
    )
    assert len(original) == flights_df.where(is_holdout).count()
    assert all(0 < row.predicted_price < math.inf for row in original)
    assert_same_rows(perturbed, original)


@parametrize_exports("planted", "sf0.01")
def test_hotel_attach_model_meets_minimum_auc(spark, export):
    scored_pdf = as_pandas(jobs.hotel_attach_model(spark, export))
    positives = scored_pdf.has_hotel.sum()
    negatives = (~scored_pdf.has_hotel).sum()
    mean_rank = scored_pdf.hotel_probability.rank()[scored_pdf.has_hotel].mean()
    auc = (mean_rank - (positives + 1) / 2) / negatives
    assert auc >= 0.62


def test_hotel_attach_model_scores_all_holdout_trips_without_leakage(spark, odd_export):
    (flights_df,) = read_tables(spark, odd_export, "flight_bookings")
    # Assign one trip per departure date and flight so that many trips start after the cutoff.
    flights_df = flights_df.withColumn(
        "trip_id", F.xxhash64("departure_date", "flight_number")
    )
    stays_df = flights_df.select("trip_id").distinct().where(F.col("trip_id") % 3 == 0)
    holdout_df = (
        flights_df.where(F.col("departure_date") >= CUTOFF).select("trip_id").distinct()
    )
    original, perturbed = (
        hotel_attach.score_holdout_trips(flights_df, df, CUTOFF)
        .drop("has_hotel")
        .collect()
        for df in (stays_df, stays_df.subtract(holdout_df))
    )
    assert len(original) == holdout_df.count()
    assert all(0 <= row.hotel_probability <= 1 for row in original)
    assert dict(perturbed) == pytest.approx(dict(original), abs=1e-6)


@parametrize_exports("planted", "sf0.1")
def test_forecast_beats_prior_year_average(spark, export):
    dates_pdf = pd.read_parquet(
        f"{export}/flight_bookings.parquet", columns=["departure_date"]
    )
    baseline = (pd.to_datetime(dates_pdf.departure_date).dt.year == 2025).sum() / 365
    forecast_pdf = as_pandas(jobs.daily_volume_forecast(spark, export))
    forecast_pdf = forecast_pdf[forecast_pdf.booking_type == "flight"]
    mae = (forecast_pdf.actual_bookings - forecast_pdf.forecast_bookings).abs().mean()
    assert mae < (forecast_pdf.actual_bookings - baseline).abs().mean()


def test_forecast_covers_full_horizon_without_leakage(spark, odd_export):
    flights_df, stays_df = read_tables(
        spark, odd_export, "flight_bookings", "hotel_bookings"
    )
    original, perturbed = (
        daily_volume.forecast(df, stays_df, CUTOFF).drop("actual_bookings").collect()
        for df in (flights_df, flights_df.where(F.col("departure_date") < CUTOFF))
    )
    assert len(original) == 56 and all(
        0 <= row.forecast_bookings < math.inf for row in original
    )
    assert_same_rows(perturbed, original)


def test_flags_injected_anomalies_but_not_seasonality_or_single_outliers(spark):
    spike_date, outage_date, sale_date, typo_date = (
        date(2024, month, 10) for month in (2, 5, 8, 11)
    )
    outlier_date = date(2026, 3, 1)
    rng = random.Random(0)
    flights = [
        {},
        {"departure_date": typo_date, "price": 30_000},
        {"departure_date": outlier_date},
    ]
    for offset in range(3 * 365):
        day = date(2023, 1, 1) + timedelta(offset)
        seasonal_factor = 1 + 0.3 * math.sin(2 * math.pi * offset / 365)
        base_volume = (
            (60 + offset / 50) * seasonal_factor * (1.4 if day.weekday() == 4 else 1)
        )
        fare = 300 * seasonal_factor * (0.5 if day == sale_date else 1)
        for _ in range(
            round(base_volume * {spike_date: 3, outage_date: 0}.get(day, 1))
        ):
            price = int(fare * rng.lognormvariate(0, 0.4))
            flights.append({"departure_date": day, "price": price})

    actual = daily_volume.detect_anomalies(
        make_df(spark, "flight_bookings", flights), make_df(spark, "hotel_bookings", [])
    ).collect()
    assert sorted(row.full_date for row in actual if row.is_volume_anomaly) == [
        spike_date,
        outage_date,
    ]
    assert [row.full_date for row in actual if row.is_price_anomaly] == [sale_date]


def make_constant_bookings(spark, *periods):
    """Build flight or hotel bookings from inclusive (start, end, bookings per day) periods."""
    periods = spark.createDataFrame(periods, "first date, last date, daily int")
    return (
        periods.withColumn("departure_date", F.explode(F.sequence("first", "last")))
        .withColumn("price", F.explode(F.array_repeat(F.lit(100), "daily")))
        .withColumn("check_in_date", F.col("departure_date"))
    )


@pytest.mark.parametrize("silent_days", [365, 366, 1500])
def test_missing_days_count_as_zero_regardless_of_gap_length(spark, silent_days):
    last_active_date = CUTOFF - timedelta(silent_days + 1)
    bookings_df = make_constant_bookings(
        spark,
        (last_active_date - timedelta(799), last_active_date, 50),
        (CUTOFF, date(2026, 3, 1), 50),
    )
    forecast_df = daily_volume.forecast(bookings_df, bookings_df, CUTOFF)
    assert values(forecast_df, "forecast_bookings") == [(pytest.approx(0.0),)] * 56
    flagged_df = daily_volume.detect_anomalies(bookings_df, bookings_df).where(
        "is_volume_anomaly"
    )
    assert values(flagged_df, "total_bookings") == [(0,)] * 2 * silent_days


@pytest.mark.parametrize("remaining", [0, 8])
def test_flags_long_outage_and_truncated_feed(spark, remaining):
    start = date(2023, 1, 1)
    outage_start = date(2024, 6, 1)
    end = date(2025, 12, 31)
    outage_dates = [outage_start + timedelta(offset) for offset in range(45)]
    flights_df = make_constant_bookings(
        spark,
        (start, outage_start - timedelta(1), 60),
        (outage_start, outage_dates[-1], remaining),
        (outage_start + timedelta(45), end, 60),
    )
    stays_df = make_constant_bookings(spark, (start, end - timedelta(10), 30))
    flagged_df = daily_volume.detect_anomalies(flights_df, stays_df).where(
        "is_volume_anomaly"
    )
    assert values(flagged_df, "booking_type", "full_date") == [
        ("flight", day) for day in outage_dates
    ] + [("hotel", end - timedelta(offset)) for offset in reversed(range(10))]


@parametrize_exports("odd", "sf0.01")
def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(spark, export):
    result_pdf = as_pandas(jobs.customer_behaviour_clusters(spark, export))
    seat_counts = Counter(
        row["customer_id"] for row in read_rows(export, "flight_bookings")
    )
    del seat_counts[None]
    assert (
        dict(
            zip(
                result_pdf.customer_id,
                (result_pdf.trips * result_pdf.seats_per_trip).round(),
            )
        )
        == seat_counts
    )

    features = np.column_stack(
        [np.log(result_pdf[["trips", "seats_per_trip"]]), result_pdf.business_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), result_pdf.segment]
    assert assigned_sq_distances.sum() <= (features**2).sum() / 2
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def get_visited_airports(export):
    """Return the known airports each customer visited before the cutoff, and on or after it."""
    known_ids = {row["airport_id"] for row in read_rows(export, "airports")}
    train = defaultdict(set)
    holdout = defaultdict(set)
    columns = ["customer_id", "departure_date", "airport_src", "airport_dst"]
    for row in read_rows(export, "flight_bookings", columns):
        customer, day, *airports = row.values()
        if customer is not None and day and known_ids.intersection(airports):
            (train if day < CUTOFF else holdout)[customer] |= known_ids.intersection(
                airports
            )
    return train, holdout


@parametrize_exports("planted", "sf0.1")
def test_recommendation_hit_rate_beats_popularity_baseline(spark, export):
    train, holdout = get_visited_airports(export)
    visitor_counts = Counter(
        airport for visited in train.values() for airport in visited
    )
    by_popularity = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )
    recommendations = as_pandas(jobs.destination_recommendations(spark, export))
    recommendations = recommendations.groupby("customer_id").airport_id.agg(set)

    def count_hits(recommend):
        return sum(bool(holdout[customer] & recommend(customer)) for customer in train)

    def recommend_popular(customer):
        return set(
            [airport for airport in by_popularity if airport not in train[customer]][:5]
        )

    assert count_hits(
        lambda customer: recommendations.get(customer, set())
    ) > count_hits(recommend_popular)


@parametrize_exports("odd", "sf0.001")
def test_recommends_five_unvisited_airports_or_all_remaining(spark, export):
    train, _ = get_visited_airports(export)
    recommendations = defaultdict(dict)
    for customer, rank, airport in values(
        jobs.destination_recommendations(spark, export)
    ):
        recommendations[customer][airport] = rank
    assert recommendations.keys() <= train.keys()
    for customer, visited in train.items():
        candidates = set().union(*train.values()) - visited
        assert recommendations[customer].keys() <= candidates
        assert (
            list(recommendations[customer].values())
            == [1, 2, 3, 4, 5][: len(candidates)]
        )
