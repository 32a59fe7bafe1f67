"""Tests for reports, their query plans, and SQL serving from a persisted star schema."""

import re
from datetime import date

import pytest

from tests import odd_rows
from tests.rows import get_physical_plan, values, write_export
from tripmart.analytics.jobs import daily_volume_trend, weekday_seasonality
from tripmart.plans.jobs import warehouse_first_run, warehouse_sql_serving
from tripmart.plans.serving import register_star
from tripmart.reports import jobs


@pytest.fixture(scope="module")
def first_load(tmp_path_factory):
    """Write the edge-case export as of the initial load, without later customer extracts."""
    tables = odd_rows.generate_tables() | {"customer_extracts": []}
    return write_export(tmp_path_factory.mktemp("first_load"), **tables)


def test_sql_serving_reads_persisted_star_without_source(spark, warehouse, tmp_path):
    sales = [
        (date(2025, 12, 31), 100),
        (date(2025, 12, 1), -30),
        (date(2025, 12, 9), None),
    ]
    sales += [(date(2026, 5, 1), None), (None, 500)]
    seat = {"flight_number": "A1", "seat_number": "1A"}
    flights = [
        {"trip_id": trip_id, "departure_date": day, "price": price, **seat}
        for trip_id, (day, price) in enumerate(sales)
    ]
    export = write_export(tmp_path / "export", flight_bookings=flights)
    warehouse_first_run(spark, export, warehouse.location)

    other_session = spark.newSession()
    monthly_df = warehouse_sql_serving(
        other_session, str(tmp_path / "gone"), warehouse.location
    )
    assert values(monthly_df) == [
        (2025, "December ", 12, 35.0, 3),
        (2026, "May      ", 5, None, 1),
    ]
    served_dtypes = {
        name: other_session.table(f"final.{name}").dtypes for name in warehouse.star()
    }
    assert served_dtypes == {name: df.dtypes for name, df in warehouse.star().items()}


def test_empty_table_is_registered_with_its_schema(spark, warehouse):
    warehouse.publish(
        {"dim_hotel": warehouse.mart("dim_hotel").replace(spark.range(0))}
    )
    register_star(warehouse, "unfilled")
    served_df = spark.table("unfilled.dim_hotel")
    assert (served_df.dtypes, served_df.count()) == ([("id", "bigint")], 0)


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.report_daily_volume, "departure_date price"),
        (jobs.report_monthly_price, "departure_date price"),
        (jobs.report_top_airlines, "airline_id price"),
        (jobs.report_top_routes, "airport_src airport_dst price"),
        (jobs.report_travel_class, "travel_class price"),
    ],
)
def test_report_scans_flights_once_with_column_pruning(spark, odd_export, job, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(job(spark, odd_export))
    )
    projections = [" ".join(re.findall(r"(\w+)#", scan)) for scan in scans]
    assert [
        cols for cols in projections if "price" in cols and "check_in" not in cols
    ] == [columns]


@pytest.mark.parametrize("job", [daily_volume_trend, weekday_seasonality])
def test_daily_series_scans_each_booking_table_once(spark, odd_export, job):
    assert get_physical_plan(job(spark, odd_export)).count("FileScan") == 2
