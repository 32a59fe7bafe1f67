"""Tests for data quality checks: booking quarantine and duplicate listing detection."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, generate_flight_bookings, sum_stage_metric, values
from tripmart.plans.staging import read_staged_tables
from tripmart.quality import quarantine
from tripmart.quality.duplicates import match_listings
from tripmart.session import run_concurrently
from tripmart.sources.parquet import read_tables


def test_union_of_accepted_and_quarantined_bookings_equals_source(
    spark, odd_export, warehouse
):
    stays_df, customers_df = read_tables(
        spark, odd_export, "hotel_bookings", "customers"
    )
    result = quarantine.validate_stays(warehouse, stays_df, customers_df)
    assert not result.accepted.isEmpty() and not result.rejected.isEmpty()
    assert values(result.accepted.union(result.rejected.drop("reasons"))) == values(
        stays_df
    )


def test_matches_spelling_variants_but_not_distinct_hotels_sharing_name_or_address(
    spark,
):
    # The hotels and misspellings are synthetic. Each inner list holds the listings of one hotel.
    directions = "Turn left at the mill.\n" * 200
    hotels = [
        [
            ("Hotel Belvédère", "12 Mill Road, Aldby", "Aldby"),
            ("HOTEL BELVEDERE ", "12 Mill Rd., Aldby", "ALDBY"),
            ("Hotel Belvedre", "12 Mill Road, Aldby", "Aldby"),
            ("Hotel Belvédère Aldby", "12 Mill Road", "Aldby"),
            ("Hotel Belvédère", "12 Mlil Road, Aldby", "Aldby"),
            ('Hotel "Belvédère" 🌴', f"{directions}12 Mill Road, Aldby", "Aldby"),
        ],
        [("Hotel Belvédère", "13 Mill Road, Aldby", "Aldby")],
        [("Hotel Belvédère", "12 Mill Road, Corby", "Corby")],
        [("Anchor Inn", "12 Mill Road, Aldby", "Aldby"), ("anchor inn", None, "Aldby")],
        [("Hotel Belvédère", None, "Aldby")],
        [(None, None, None)],
        [(None, None, None)],
        [("", "", "")],
    ]
    columns = ("hotel_id", "hotel_name", "hotel_address", "city")
    listings, expected = [], []
    for index, hotel in enumerate(hotels):
        for id_, listing in enumerate(hotel, start=10 * index):
            listings.append(dict(zip(columns, (id_, *listing))))
            expected.append((id_, 10 * index, len(hotel)))
    matched_df = match_listings(make_df(spark, "hotel", listings))
    assert (
        values(matched_df, "hotel_id", "canonical_hotel_id", "group_size") == expected
    )


def test_groups_exact_duplicates_with_misspelled_duplicates(spark, as_if_large):
    # The hotel and its misspelling are synthetic.
    names = ["Harbour Lodge", "Harbuor Lodge", "Station Hotel"]
    location = {"hotel_address": "4 Quay Lane", "city": "Aldby"}
    listings = [
        {"hotel_id": id_, "hotel_name": names[id_ % 3], **location}
        for id_ in range(900)
    ]
    matched_df = match_listings(make_df(spark, "hotel", listings))
    expected = [(id_, 2, 300) if id_ % 3 == 2 else (id_, 0, 600) for id_ in range(900)]
    assert (
        values(matched_df, "hotel_id", "canonical_hotel_id", "group_size") == expected
    )


@pytest.mark.parametrize("city", ["Newport", None])
def test_same_name_in_different_countries_does_not_match(spark, city):
    # The hotels are synthetic.
    hotels = [("Royal Inn", country) for country in ("UK", None, "Kenya", "uk ", "")]
    hotels += [("Old Mill", None), ("Old Mill", "UK")]
    location = {"hotel_address": "2 High Street", "city": city}
    listings = [
        {"hotel_id": id_, "hotel_name": name, "country": country, **location}
        for id_, (name, country) in enumerate(hotels)
    ]
    matched_df = match_listings(make_df(spark, "hotel", listings))
    actual = [
        row[1:]
        for row in values(matched_df, "hotel_id", "canonical_hotel_id", "group_size")
    ]
    assert actual == [(0, 2), (1, 2), (2, 1), (0, 2), (1, 2), (5, 2), (5, 2)]


def test_validation_memory_does_not_grow_with_booking_count(spark, warehouse):
    customers_df = make_df(
        spark, "customers", [{"customer_id": n} for n in range(0, 1_000, 2)]
    )

    def measure_peak_memory(row_count):
        flights_df = generate_flight_bookings(spark, row_count)
        validate = partial(
            quarantine.screen_flights, warehouse, flights_df, customers_df
        )
        return sum_stage_metric(spark, "peakExecutionMemory", validate)

    assert measure_peak_memory(2_000) >= measure_peak_memory(200_000)
    assert warehouse.checked("flight_bookings").read("quarantine").count() == 100_000


def test_concurrent_writes_leave_session_config_unchanged(
    spark, warehouse, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed = []

    def spy_writer(df):
        observed.append((spark.conf.get(conf_key), df.sparkSession.conf.get(conf_key)))
        return df.write

    monkeypatch.setattr("tripmart.storage.table.writer", spy_writer)
    sections = {"even": F.col("id") % 2 == 0, "odd": F.lit(True)}
    writes = [
        partial(warehouse.live(name).write, None, spark.range(4), sections)
        for name in "ab"
    ]
    assert [
        version.row_count("odd") for version in run_concurrently(spark, *writes)
    ] == [2, 2]
    assert observed == [("0", "3")] * 2
    assert spark.conf.get(conf_key) == "0"
