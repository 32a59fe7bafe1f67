"""Tests for the SCD Type 2 customer history across successive runs."""

from datetime import datetime

import pytest

from tests.rows import make_df, values
from tripmart.plans.snapshot import Snapshot, observations_at
from tripmart.storage.table import WriteRejectedError

JAN, FEB, MAR, APR = (datetime(2026, month, 1) for month in range(1, 5))


@pytest.fixture
def snapshot(warehouse):
    return Snapshot(warehouse)


def customers(spark, *rows):
    columns = ("customer_id", "customer_country")
    return make_df(spark, "customers", [dict(zip(columns, row)) for row in rows])


def make_extracts_df(spark, *rows):
    columns = ("customer_id", "customer_country", "extracted_at")
    return make_df(
        spark, "customer_extracts", [dict(zip(columns, row)) for row in rows]
    )


def read_history(snapshot):
    return values(
        snapshot.read(), "customer_id", "valid_from", "valid_to", "customer_country"
    )


def test_creates_versions_for_changed_but_not_missing_customers(spark, snapshot):
    snapshot.merge_run(customers(spark, (1, "North"), (2, None), (3, "South")), JAN)
    snapshot.merge_run(customers(spark, (1, None), (2, None), (4, "")), FEB)
    snapshot.merge_run(customers(spark, (1, "North"), (3, "South"), (4, " ")), MAR)
    assert read_history(snapshot) == [
        (1, JAN, FEB, "North"),
        (1, FEB, MAR, None),
        (1, MAR, None, "North"),
        (2, JAN, None, None),
        (3, JAN, None, "South"),
        (4, FEB, MAR, ""),
        (4, MAR, None, " "),
    ]
    february_closed_paths = snapshot.table.version(2).paths("closed")
    assert snapshot.table.current().paths("closed")[:1] == february_closed_paths


def test_ignores_duplicate_and_stale_runs(spark, snapshot):
    snapshot.merge_run(customers(spark, (1, "North")), JAN)
    extracts = make_extracts_df(spark, (1, "South", MAR), (1, "South", MAR))
    snapshot.catch_up(extracts)
    snapshot.catch_up(extracts)
    snapshot.merge_run(customers(spark, (1, "East")), MAR)
    assert snapshot.table.current().number == 2
    snapshot.merge_sightings(observations_at(customers(spark, (1, "West")), FEB))
    assert read_history(snapshot) == [(1, JAN, MAR, "North"), (1, MAR, None, "South")]


@pytest.mark.parametrize("rows", [[(None, "North")], [(1, "North"), (1, "North")]])
def test_rejects_null_or_duplicate_customer_ids(spark, snapshot, rows):
    with pytest.raises(WriteRejectedError, match="customer_id"):
        snapshot.merge_run(customers(spark, *rows), JAN)
    assert snapshot.table.latest() is None


@pytest.mark.parametrize(
    "countries", [("North", "South"), ("South", "North"), ("South", None)]
)
def test_conflicting_extract_rows_leave_history_unchanged(spark, snapshot, countries):
    snapshot.merge_run(customers(spark, (1, "North")), JAN)
    extracts = make_extracts_df(
        spark, *[(1, country, FEB) for country in countries], (1, "West", APR)
    )
    with pytest.raises(WriteRejectedError, match="repeated within one run"):
        snapshot.catch_up(extracts)
    assert (read_history(snapshot), snapshot.last_run()) == (
        [(1, JAN, None, "North")],
        JAN,
    )
