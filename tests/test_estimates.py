"""Verify that approximate aggregates stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.rows import make_df, read_rows
from tripmart.analytics import estimates


@pytest.fixture(scope="module")
def flights(odd_export):
    """Return the edge-case rows plus enough random rows to force the sketches to approximate."""
    rng = random.Random(0)
    return read_rows(odd_export, "flight_bookings") + [
        {
            "airline_id": 2,
            "customer_id": rng.randrange(50_000),
            "departure_date": date(2023, 5, 1)
            + timedelta(rng.choice([0, 1, 29, 30, 31])),
            "price": int(rng.lognormvariate(6, 1)),
        }
        for _ in range(60_000)
    ]


def group_values(rows, key_fn, value_col):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row[value_col])
    return groups


def is_close(estimate, customer_ids):
    exact_count = len(set(customer_ids) - {None})
    return abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_estimates_customers_per_airline_and_year(spark, flights):
    flights = [*flights, {"airline_id": 77, "departure_date": date(2023, 1, 1)}]
    valid_rows = [
        row
        for row in flights
        if row["airline_id"] is not None and row["departure_date"]
    ]
    groups = group_values(
        [{"customer_id": None, **row} for row in valid_rows],
        lambda row: (row["airline_id"], row["departure_date"].year),
        "customer_id",
    )
    actual = estimates.estimate_airline_customers(
        make_df(spark, "flight_bookings", flights)
    ).collect()
    assert {row[:2]: row.total_bookings for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    assert all(is_close(row.approx_customers, groups[row[:2]]) for row in actual)
    assert [row.approx_customers for row in actual if row.airline_id == 77] == [0]


def test_estimates_daily_and_rolling_30_day_active_customers(
    spark, flights, odd_export
):
    stays = read_rows(odd_export, "hotel_bookings")
    bookings = flights + [
        {**stay, "departure_date": stay["check_in_date"]} for stay in stays
    ]
    valid_rows = [
        row
        for row in bookings
        if row["customer_id"] is not None and row["departure_date"]
    ]
    ids_by_day = group_values(
        valid_rows, lambda row: row["departure_date"], "customer_id"
    )

    actual = estimates.estimate_active_customers(
        make_df(spark, "flight_bookings", flights),
        make_df(spark, "hotel_bookings", stays),
    ).collect()
    assert {row[0]: row.total_bookings for row in actual} == {
        k: len(v) for k, v in ids_by_day.items()
    }
    for day, _, daily_estimate, rolling_estimate in actual:
        window_ids = [
            id_ for lag in range(30) for id_ in ids_by_day.get(day - timedelta(lag), [])
        ]
        assert is_close(daily_estimate, ids_by_day[day]) and is_close(
            rolling_estimate, window_ids
        )


def test_price_quantiles_are_observed_prices_within_rank_error(spark, flights):
    def get_group_key(row):
        return (
            row["departure_date"].year,
            row["departure_date"].month,
            row.get("travel_class"),
        )

    priced_rows = [
        row for row in flights if row["price"] is not None and row["departure_date"]
    ]
    groups = group_values(priced_rows, get_group_key, "price")
    actual = estimates.estimate_price_quantiles(
        make_df(spark, "flight_bookings", flights)
    ).collect()
    assert {row[:3]: row.priced_bookings for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        prices, size = sorted(groups[row[:3]]), row.priced_bookings
        for quantile, price in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - quantile * size) <= 0.001 * size + 1 for rank in ranks
            )
