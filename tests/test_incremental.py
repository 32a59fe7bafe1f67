"""Verify that incremental loads from change feeds are resumable and idempotent."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.rows import make_df, count_shuffled_scans, values, write_export
from tripmart.definitions import load_sql_definition
from tripmart.plans import jobs
from tripmart.plans.bookings import union_bookings_with_keys
from tripmart.plans.incremental import LiveDailyTotals, LiveHotelFact
from tripmart.plans.refresh import refresh_from_changes
from tripmart.plans.star import rebuild_star
from tripmart.plans.warehouse import Warehouse
from tripmart.reports.volume import daily_volume
from tripmart.sources.parquet import read_tables
from tripmart.streaming.jobs import stream_hotel_bookings_upsert


def make_change(change_id, change_type, trip_id, month=1, **booking):
    envelope = {"change_id": change_id, "change_type": change_type}
    return {
        **envelope,
        "received_at": datetime(2026, month, 1),
        "trip_id": trip_id,
        **booking,
    }


@pytest.mark.parametrize(
    "job, area, table",
    [
        (jobs.flight_bookings_merge, Warehouse.staging, "flight_bookings"),
        (jobs.fct_daily_bookings_incremental, Warehouse.live, "ledger_totals"),
    ],
)
def test_interrupted_job_resumes_from_first_incomplete_month(
    spark, odd_export, warehouse, outage, job, area, table
):
    with outage(table, after_writes=2):
        job(spark, odd_export, warehouse.location)
    assert area(warehouse, table).current().number == 2

    for _ in range(2):
        result_df = job(spark, odd_export, warehouse.location)
        # One version for the full load, then one each for January, February and March.
        assert area(warehouse, table).current().number == 4
    assert_matches_sql(result_df, load_sql_definition(job.__name__), odd_export)


def test_daily_totals_apply_late_changes_to_processed_months(
    spark, odd_export, warehouse
):
    full_load = read_tables(spark, odd_export, "flight_bookings", "hotel_bookings")
    feeds = read_tables(
        spark, odd_export, "flight_booking_changes", "hotel_booking_changes"
    )
    totals = LiveDailyTotals(warehouse, *full_load)
    totals.catch_up(*[feed.filter(F.col("change_id") % 2 == 0) for feed in feeds])
    totals.catch_up(*feeds)
    assert_matches_sql(
        totals.read(), load_sql_definition("fct_daily_bookings_incremental"), odd_export
    )


def test_daily_totals_store_one_snapshot_per_month(spark, warehouse):
    old_date = date(2025, 1, 1)
    new_date = date(2025, 6, 1)
    stays_df = make_df(
        spark,
        "hotel_bookings",
        [{"trip_id": 1, "check_in_date": old_date, "price": 50}],
    )
    changes = [
        make_change(5, "update", 1, month=1, check_in_date=new_date),
        make_change(4, "update", 1, month=2, check_in_date=old_date, price=70),
        make_change(6, "delete", 1, month=3),
    ]
    totals = LiveDailyTotals(warehouse, make_df(spark, "flight_bookings", []), stays_df)
    totals.catch_up(
        make_df(spark, "flight_booking_changes", []),
        make_df(spark, "hotel_booking_changes", changes),
    )
    snapshots = [totals.totals.version(version).read() for version in range(1, 5)]
    assert [
        values(df, "full_date", "total_bookings", "total_revenue") for df in snapshots
    ] == [
        [(old_date, 1, 50)],
        [(new_date, 1, None)],
        [(new_date, 1, None)],
        [],
    ]


def test_batch_restates_only_affected_dates(spark, warehouse):
    old_date, new_date, other_date = (date(2025, month, 1) for month in (1, 2, 3))
    trip_dates = enumerate([old_date, old_date, other_date, None])
    stays_df = make_df(
        spark,
        "hotel_bookings",
        [{"trip_id": n, "check_in_date": day} for n, day in trip_dates],
    )
    changes_df = make_df(
        spark,
        "hotel_booking_changes",
        [make_change(1, "update", 0, 4, check_in_date=new_date)],
    )
    totals = LiveDailyTotals(warehouse, make_df(spark, "flight_bookings", []), stays_df)
    totals.catch_up(make_df(spark, "flight_booking_changes", []), changes_df)
    april = date(2026, 4, 1)
    restated = values(totals.totals.read(), "full_date", "restated_in")
    assert restated == [
        (old_date, april),
        (new_date, april),
        (other_date, None),
        (None, None),
    ]


def test_daily_totals_look_up_previous_values_without_shuffle(
    spark, odd_export, warehouse, as_if_large
):
    full_load = read_tables(spark, odd_export, "flight_bookings", "hotel_bookings")
    feeds = read_tables(
        spark, odd_export, "flight_booking_changes", "hotel_booking_changes"
    )
    totals = LiveDailyTotals(warehouse, *full_load)
    totals.catch_up(*feeds)
    changes_df = union_bookings_with_keys(
        *feeds, "change_id", "change_type", "received_at"
    )
    assert count_shuffled_scans(
        totals.entries(spark.createDataFrame(changes_df.toArrow()))
    ) == (0, 3)


def write_export_with_changes(export_dir, booking_type):
    """Write trips 1-3 priced at 10, plus changes: reschedule and reprice 1, delete 2, insert 4."""

    def make_booking(day, price):
        date_fields = dict.fromkeys(
            ("departure_date", "check_in_date", "check_out_date"), date(2026, 5, day)
        )
        return {
            "flight_number": "A1",
            "seat_number": "1A",
            "price": price,
            **date_fields,
        }

    changes = [
        make_change(5, "update", 1, **make_booking(2, 70)),
        make_change(6, "delete", 2, **make_booking(1, 10)),
        make_change(7, "insert", 4, **make_booking(3, 5)),
    ]
    tables = {
        "bookings": [
            {"trip_id": trip_id, **make_booking(1, 10)} for trip_id in (1, 2, 3)
        ]
    }
    tables["booking_changes"] = changes
    return write_export(
        export_dir, **{f"{booking_type}_{name}": rows for name, rows in tables.items()}
    )


@pytest.mark.parametrize(
    "kind, job",
    [("flight", jobs.flight_bookings_merge), ("hotel", stream_hotel_bookings_upsert)],
)
def test_merged_changes_propagate_to_star_without_extract(
    spark, warehouse, tmp_path, kind, job
):
    export = write_export_with_changes(tmp_path / "export", kind)
    jobs.warehouse_first_run(spark, export, warehouse.location)
    job(spark, export, warehouse.location)
    star = rebuild_star(warehouse)

    for df in (spark.table(f"stg_{kind}_bookings"), star[f"fct_{kind}_bookings"]):
        assert values(df, "trip_id", "price") == [(1, 70), (3, 10), (4, 5)]
    revenues = values(daily_volume(star), "full_date", "total_revenue")
    assert revenues == [
        (date(2026, 5, 1), 10),
        (date(2026, 5, 2), 70),
        (date(2026, 5, 3), 5),
    ]


def test_changes_are_reapplied_after_full_load(spark, warehouse, tmp_path):
    export = write_export_with_changes(tmp_path / "export", "flight")
    for _ in range(2):
        jobs.staging_load_one_table(spark, export, warehouse.location)
        merged_df = jobs.flight_bookings_merge(spark, export, warehouse.location)
        assert values(merged_df, "trip_id", "price") == [(1, 70), (3, 10), (4, 5)]


def test_refresh_ignores_stale_changes(spark, warehouse, tmp_path):
    export = write_export_with_changes(tmp_path / "export", "hotel")
    jobs.warehouse_refresh_from_changes(spark, export, warehouse.location)
    late_changes = [
        make_change(3, "update", 1, price=99),
        make_change(4, "update", 2),
        make_change(8, "delete", 3),
    ]
    empty_feed_df = make_df(spark, "flight_booking_changes", [])
    refresh_from_changes(
        warehouse, empty_feed_df, make_df(spark, "hotel_booking_changes", late_changes)
    )
    served_df = spark.table("final.fct_hotel_bookings")
    assert values(served_df, "hotel_booking_key", "trip_id", "price") == [
        (1, 1, 70),
        (2, 4, 5),
    ]
    assert values(spark.table("final.dim_date"), "date_key") == [
        (20260502,),
        (20260503,),
    ]


def test_hotel_fact_surrogate_keys_are_stable_and_never_reused(spark, warehouse):
    customers_df = spark.createDataFrame(
        [(8, 1)], "customer_id bigint, customer_key bigint"
    )
    fact = LiveHotelFact(
        warehouse, customers_df, customers_df.toDF("hotel_id", "hotel_key")
    )
    fact.start(
        make_df(
            spark, "hotel_bookings", [{"trip_id": trip_id} for trip_id in (10, 20, 30)]
        )
    )

    first_batch = [
        make_change(2, "delete", 30),
        make_change(3, "delete", 10),
        make_change(4, "insert", 5),
    ]
    second_batch = [
        make_change(1, "update", 30),
        make_change(5, "insert", 10, customer_id=8),
        make_change(6, "insert", 1),
    ]
    for batch in (first_batch, second_batch, first_batch + second_batch):
        fact.merge(make_df(spark, "hotel_booking_changes", batch))
    assert values(fact.read(), "hotel_booking_key", "trip_id", "customer_key") == [
        (1, 10, 1),
        (2, 20, None),
        (4, 5, None),
        (5, 1, None),
    ]
