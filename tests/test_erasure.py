"""Verify that erasure removes personal data and preserves keys, using synthetic customers."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import values, write_export
from tripmart.plans.erasure import erase_customers
from tripmart.plans.jobs import warehouse_first_run
from tripmart.plans.star import rebuild_star

FLIGHT_BOOKING = {
    "trip_id": 1,
    "flight_number": "A1",
    "seat_number": "1A",
    "departure_date": date(2026, 1, 5),
}


def test_interrupted_erasure_completes_on_retry(spark, warehouse, tmp_path, outage):
    for month, name in [(1, "Secret"), (2, "Secret-Smith")]:
        names = {5: name, 7: "Public"}
        customers = [
            {"customer_id": id_, "customer_family_name": names[id_]} for id_ in names
        ]
        export = write_export(
            tmp_path / name,
            customers=customers,
            flight_bookings=[{"customer_id": 5, **FLIGHT_BOOKING}],
        )
        warehouse_first_run(spark, export, warehouse.location, datetime(2026, month, 1))

    requests_df = spark.createDataFrame(
        [(5,), (5,), (99,), (None,)], "customer_id bigint"
    )
    with outage("dim_customer"):
        erase_customers(warehouse, requests_df)
    for stale_path in erase_customers(warehouse, requests_df):
        shutil.rmtree(stale_path)

    tables = [
        pq.ParquetFile(file).read()
        for file in Path(warehouse.location).rglob("*.parquet")
    ]
    stored_text = str([table.to_pylist() for table in tables])
    assert "Public" in stored_text and "Secret" not in stored_text
    for star in (warehouse.star(), rebuild_star(warehouse)):
        columns = ("customer_key", "customer_id", "customer_family_name", "is_current")
        expected = [(1, 5, None, False), (2, 5, None, True), (3, 7, "Public", True)]
        assert values(star["dim_customer"], *columns) == expected
        assert values(star["fct_flight_bookings"], "customer_key") == [(2,)]
