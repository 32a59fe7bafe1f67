"""Tests that staging tables mirror the source and are left unchanged by a failed load."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import make_arrow_table, values, write_export
from tripmart.plans.staging import load_tables
from tripmart.sources.parquet import ParquetSource
from tripmart.sources.schemas import SchemaMismatchError
from tripmart.storage.table import WriteRejectedError

STAYS = [{"trip_id": 1, "price": 80}, {"trip_id": 2}]


def make_source(spark, export_dir, **tables):
    return ParquetSource(spark, write_export(export_dir, **tables))


def make_source_with_stays(spark, export_dir, stays: pa.Table):
    source = make_source(spark, export_dir)
    pq.write_table(stays, export_dir / "hotel_bookings.parquet")
    return source


def test_load_replaces_only_the_requested_table_and_view(spark, warehouse, tmp_path):
    first_source = make_source(
        spark, tmp_path / "first", hotel_bookings=STAYS, hotel=[{"hotel_id": 4}]
    )
    load_tables(first_source, warehouse, ["hotel", "hotel_bookings"])
    second_source = make_source(
        spark, tmp_path / "second", hotel_bookings=[{"trip_id": 3}]
    )
    load_tables(second_source, warehouse, ["hotel_bookings"])

    assert values(spark.table("stg_hotel_bookings"), "trip_id") == [(3,)]
    assert values(warehouse.staging("hotel").read(), "hotel_id") == [(4,)]


def test_null_key_fails_only_the_affected_table_and_raises_alert(
    spark, warehouse, tmp_path
):
    table_names = ["hotel", "hotel_bookings"]
    load_tables(
        make_source(spark, tmp_path / "good", hotel_bookings=STAYS),
        warehouse,
        table_names,
    )
    invalid_source = make_source(
        spark,
        tmp_path / "bad",
        hotel_bookings=[{"trip_id": 1}, {}],
        hotel=[{"hotel_id": 4}],
    )
    journal = warehouse.journal()
    with pytest.raises(WriteRejectedError):
        load_tables(invalid_source, warehouse, table_names, journal)

    stays = warehouse.staging("hotel_bookings").read()
    assert values(stays, "trip_id", "price") == [(1, 80), (2, None)]
    row_counts = {
        step: entry["rows"] for step, entry in journal.finished_steps().items()
    }
    assert row_counts == {"load_hotel": 1}
    (alert,) = warehouse.alerts()
    assert (
        alert["step"] == "load_hotel_bookings"
        and "required column trip_id" in alert["error"]
    )


def test_load_includes_new_source_columns(spark, warehouse, tmp_path):
    stays = make_arrow_table("hotel_bookings", STAYS).add_column(
        0, "room", [["single", None]]
    )
    staged = load_tables(
        make_source_with_stays(spark, tmp_path, stays), warehouse, ["hotel_bookings"]
    )
    assert staged["hotel_bookings"].columns == stays.column_names


@pytest.mark.parametrize(
    "price, problem", [(None, "missing"), (["80", None], "string")]
)
def test_schema_mismatch_reports_missing_or_mistyped_column(
    spark, warehouse, tmp_path, price, problem
):
    stays = make_arrow_table("hotel_bookings", STAYS).drop_columns("price")
    stays = stays.append_column("price", [price]) if price else stays
    with pytest.raises(SchemaMismatchError, match=f"column price is {problem}"):
        load_tables(
            make_source_with_stays(spark, tmp_path, stays),
            warehouse,
            ["hotel_bookings"],
        )
    assert warehouse.staging("hotel_bookings").latest() is None
