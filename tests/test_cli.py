"""End-to-end tests of the CLI as an operator or scheduler would invoke it."""

import json
import shutil
import uuid
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tripmart.catalog import all_jobs, get_doc_summary
from tripmart.cli import main
from tripmart.definitions import load_sql_definition


@pytest.fixture
def command(spark, tmp_path):
    """Provide a helper that runs a CLI command, asserts success and reads back its output."""

    def run_command(*args):
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_builds_warehouse_in_steps_then_streams_updates(command, odd_export, tmp_path):
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    command("load", "--source", odd_export, *warehouse_args)
    command("snapshot", "--run-time", "2026-01-01", *warehouse_args)
    assert_matches_sql(
        command("rebuild", *warehouse_args),
        load_sql_definition("warehouse_first_run"),
        odd_export,
    )
    assert command("reconcile", *warehouse_args).count() == 8

    for stream_name, feed, definition_name in [
        ("hotel_bookings", "hotel_booking_changes", "stream_hotel_bookings_upsert"),
        ("customer_history", "customer_extracts", "customer_snapshot_merge"),
    ]:
        (tmp_path / "inbox" / feed).mkdir(parents=True)
        shutil.copy(f"{odd_export}/{feed}.parquet", tmp_path / "inbox" / feed)
        result_df = command(
            "stream", stream_name, "--inbox", str(tmp_path / "inbox"), *warehouse_args
        )
        assert_matches_sql(result_df, load_sql_definition(definition_name), odd_export)


def test_failure_returns_exit_code_one_and_records_alert(warehouse, tmp_path, capsys):
    warehouse_args = ("--warehouse", warehouse.location)
    assert (
        main(
            [
                "load",
                "--source",
                str(tmp_path / "missing"),
                "--table",
                "hotel",
                *warehouse_args,
            ]
        )
        == 1
    )
    assert main(["alerts", *warehouse_args]) == 0
    assert json.loads(capsys.readouterr().out)["step"] == "load_hotel"


def test_lists_jobs_and_runs_job_by_name(spark, sample_export, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    assert main(["job", "report_travel_class", "--source", sample_export]) == 0
    assert "business" in capsys.readouterr().out


def test_job_docs_match_catalog():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    expected_rows = [
        f"| `{name}` | {get_doc_summary(job)} |" for name, job in all_jobs().items()
    ]
    assert [
        line for line in jobs_doc.splitlines() if line.startswith("| `")
    ] == expected_rows
