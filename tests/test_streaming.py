"""Tests that streams process rows exactly once across restarts and read large exports in place."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.rows import make_arrow_table, values
from tripmart.catalog import all_jobs
from tripmart.definitions import load_sql_definition
from tripmart.session import changed_settings
from tripmart.sources.schemas import DECLARED_TABLES
from tripmart.streaming import jobs
from tripmart.streaming.live import LiveStreams

FLIGHT_FEED = "flight_booking_changes"
HOTEL_FEED = "hotel_booking_changes"
# Maps each job to the live stream that continues it and the streaming source tables they share.
STREAM_CASES = {
    "stream_daily_bookings": ("daily_totals", "flight_bookings", "hotel_bookings"),
    "stream_flight_fact_load": ("sold_seats", FLIGHT_FEED),
    "stream_customer_history": ("customer_history", "customer_extracts"),
    "stream_hotel_bookings_upsert": ("hotel_bookings", HOTEL_FEED),
    "stream_hourly_booking_activity": ("hourly_activity", FLIGHT_FEED),
    "stream_airline_sliding_price": ("sliding_airline_price", FLIGHT_FEED),
    "stream_flight_hotel_match": ("flight_hotel_pairs", FLIGHT_FEED, HOTEL_FEED),
}
STREAMING_JOBS = [job for name, job in all_jobs().items() if name.startswith("stream_")]


def committed_batches(warehouse):
    return sorted(Path(warehouse.location).glob("streams/*/commits/[0-9]"))


def land(inbox, feed, *changes):
    """Write a Parquet file of insert events to the inbox from (change_id, trip_id, year) tuples."""
    rows = [
        {"change_id": change_id, "change_type": "insert", "trip_id": trip_id}
        | dict.fromkeys(["changed_at", "received_at"], datetime(year, 1, 1))
        for change_id, trip_id, year in changes
    ]
    feed_dir = inbox / f"{feed}_booking_changes"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(feed_dir.name, rows),
        feed_dir / f"{len([*feed_dir.iterdir()])}.parquet",
    )


def slice_quarters(export_dir, table, start, end):
    """Return quarters [start, end) of a table's rows, sorted first by `extracted_at` if present."""
    rows = pq.read_table(f"{export_dir}/{table}.parquet")
    rows = rows.sort_by("extracted_at") if "extracted_at" in rows.column_names else rows
    return rows[len(rows) * start // 4 : len(rows) * end // 4]


def copy_export_without(export_dir, tables, target_dir):
    ignore = shutil.ignore_patterns(*[f"{table}.parquet" for table in tables])
    return shutil.copytree(export_dir, target_dir, ignore=ignore)


@pytest.mark.parametrize(
    "job", [jobs.stream_daily_bookings, jobs.stream_customer_history]
)
def test_source_file_can_grow_and_become_a_directory(
    spark, odd_export, warehouse, tmp_path, job
):
    _, *tables = STREAM_CASES[job.__name__]
    for end, write in [
        (1, pq.write_table),
        (2, pq.write_table),
        (4, pq.write_to_dataset),
    ]:
        export_dir = copy_export_without(odd_export, tables, tmp_path / f"export-{end}")
        for table in tables:
            write(
                slice_quarters(odd_export, table, 0, end),
                export_dir / f"{table}.parquet",
            )
        result = job(spark, str(export_dir), warehouse.location)
        assert_matches_sql(result, load_sql_definition(job.__name__), str(export_dir))


@pytest.mark.parametrize("is_in_order", [True, False])
def test_extracts_split_by_run_are_not_copied(
    spark, odd_export, warehouse, tmp_path, is_in_order
):
    export_dir = copy_export_without(
        odd_export, ["customer_extracts"], tmp_path / "export"
    )
    (table_dir := export_dir / "customer_extracts.parquet").mkdir()
    rows = slice_quarters(odd_export, "customer_extracts", 0, 4)
    for index, extracted_at in enumerate(rows["extracted_at"].unique()):
        pq.write_table(
            rows.filter(pc.field("extracted_at") == extracted_at),
            table_dir / f"{index}.parquet",
        )
        os.utime(
            table_dir / f"{index}.parquet",
            (0, 100 + (index if is_in_order else -index)),
        )

    result = jobs.stream_customer_history(spark, str(export_dir), warehouse.location)
    assert_matches_sql(
        result, load_sql_definition("stream_customer_history"), odd_export
    )
    assert (len(committed_batches(warehouse)) > 1) == is_in_order
    assert not (warehouse.root / "inbox").exists()


def test_job_rejects_changed_inbox_path(warehouse, tmp_path):
    land(tmp_path / "first", "flight")
    LiveStreams(warehouse, str(tmp_path / "first")).hourly_activity()
    with pytest.raises(ValueError, match="first"):
        LiveStreams(warehouse, str(tmp_path / "second")).hourly_activity()


def test_counts_late_changes_and_drops_late_duplicates(warehouse, tmp_path):
    for changes in ([(1, 1, 1960)] * 50, [(2, 2, 2026)], [(1, 1, 1960), (3, 3, 1960)]):
        land(tmp_path, "flight", *changes)
        stream = LiveStreams(warehouse, str(tmp_path)).hourly_activity()
        query = stream.catch_up()
    actual = values(stream.read(), "hour_start", "total_changes")
    assert actual == [(datetime(1960, 1, 1), 2), (datetime(2026, 1, 1), 1)]
    assert "Arrow" not in query._jsq.explainInternal(False)


def test_join_matches_late_arriving_booking(warehouse, tmp_path):
    land(tmp_path, "hotel", (8, 2, 2026))
    land(tmp_path, "flight", (1, 1, 1960), (2, 2, 2026))
    stream = LiveStreams(warehouse, str(tmp_path)).flight_hotel_pairs()
    stream.catch_up()
    land(tmp_path, "hotel", (9, 1, 1960), (8, 2, 2026))
    stream.catch_up()
    assert values(stream.read(), "flight_change_id", "hotel_change_id") == [
        (1, 9),
        (2, 8),
    ]


@pytest.mark.parametrize("hot, other", [("flight", "hotel"), ("hotel", "flight")])
def test_newly_skewed_trip_key_is_distributed_across_tasks(
    warehouse, tmp_path, as_if_large, hot, other
):
    land(tmp_path, hot, (-1, 2, 2026))
    land(tmp_path, other, (9, 1, 2026))
    LiveStreams(warehouse, str(tmp_path)).flight_hotel_pairs().catch_up()
    land(tmp_path, hot, *[(change_id, 1, 2026) for change_id in range(300)])
    stream = LiveStreams(warehouse, str(tmp_path)).flight_hotel_pairs()
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with changed_settings(warehouse.spark, no_coalesce_conf):
        stream.catch_up()

    assert values(stream.read(), f"{hot}_change_id") == [
        (change_id,) for change_id in range(300)
    ]
    rows_per_task = stream.read().groupBy("_metadata.file_path").count()
    assert max(values(rows_per_task, "count")) < (100,)


def test_multi_file_export_is_streamed_without_copying(
    spark, odd_export, warehouse, tmp_path
):
    export_dir = tmp_path / "export"
    for name in DECLARED_TABLES:
        rows = pq.read_table(f"{odd_export}/{name}.parquet")
        table_dir = export_dir / f"{name}.parquet"
        rows_per_file = len(rows) // 6 + 1
        pq.write_to_dataset(
            rows,
            table_dir,
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )

    result = jobs.stream_daily_bookings(spark, str(export_dir), warehouse.location)
    assert_matches_sql(result, load_sql_definition("stream_daily_bookings"), odd_export)
    assert len(committed_batches(warehouse)) == 3
    assert not (warehouse.root / "inbox").exists()
