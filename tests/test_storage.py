"""Tests for atomic table writes, merges and scratch space on shared storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.rows import get_physical_plan, count_shuffled_scans, values
from tripmart.session import changed_settings
from tripmart.storage.merged import MergedTable
from tripmart.storage.scratch import ScratchTables, materialize, create_scratch_folder
from tripmart.storage.table import WriteRejectedError

REVISION_SCHEMA = "id bigint, note string, last_change_id bigint, is_deleted boolean"


@pytest.fixture
def table(warehouse):
    return warehouse.live("numbers")


def list_data_folders(table):
    return [name for name in table.folder.names() if name.startswith("data-")]


def test_table_can_be_overwritten_with_rows_read_from_itself(spark, table):
    original = table.replace(spark.range(3)).read()
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert values(table.read()) == [(10,), (11,), (12,)]
    assert values(original) == [(0,), (1,), (2,)]


def test_empty_table_preserves_schema(spark, table):
    table.replace(spark.range(0))
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_rejected_and_failed_writes_are_rolled_back(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(WriteRejectedError, match="5 row.* with an odd id"):
        table.replace(spark.range(10), reject={"an odd id": F.col("id") % 2 == 1})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(10).select((1 / (F.col("id") - 9)).alias("id")))
    assert values(table.read()) == [(0,), (1,)]
    assert len(list_data_folders(table)) == 1


def test_concurrent_write_conflict_fails_without_losing_an_update(
    spark, warehouse, table
):
    base_version = table.replace(spark.range(1))
    warehouse.live("numbers").append(base_version, spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.append(base_version, spark.range(2, 3))
    assert values(table.read()) == [(0,), (1,)]
    assert values(table.current().added()) == [(1,)]
    assert len(list_data_folders(table)) == 2


def test_superseded_excludes_folders_referenced_by_retained_versions(spark, table):
    first_version = table.replace(spark.range(1))
    table.append(table.replace(spark.range(2)), spark.range(3))
    assert table.superseded(oldest_kept=1) == []
    assert table.superseded(oldest_kept=3) == first_version.paths()


def test_merge_result_is_independent_of_change_order(spark, table):
    rng = random.Random(1)
    changes = [
        (rng.randrange(20), f"note {n}", n, rng.random() < 0.4) for n in range(40)
    ]
    expected = {key: (key, "loaded", None, False) for key in range(0, 30, 2)}
    expected.update({change[0]: change for change in changes})

    bookings = MergedTable(table, ["id"])
    bookings.start(spark.range(0, 30, 2).withColumn("note", F.lit("loaded")))
    unordered_changes = rng.sample(changes + changes[:9], 49)
    for start in range(0, len(unordered_changes), 7):
        with changed_settings(
            spark, {"spark.sql.shuffle.partitions": str(4 + start % 9)}
        ):
            bookings.merge(
                spark.createDataFrame(
                    unordered_changes[start : start + 7], REVISION_SCHEMA
                )
            )

    assert table.mark("loaded") == 12
    assert values(bookings.read()) == sorted(
        row[:3] for row in expected.values() if not row[3]
    )


def test_merge_writes_only_changed_rows(spark, table):
    bookings = MergedTable(table, ["id"])
    bookings.start(spark.range(100).withColumn("note", F.lit("loaded")))
    version = bookings.merge(
        spark.createDataFrame([(5, "changed", 1, False)] * 3, REVISION_SCHEMA)
    )
    assert values(version.added()) == [(5, "changed", 1, False)]


def test_merge_and_read_do_not_shuffle_stored_data(spark, table, as_if_large):
    table.replace(spark.range(100).withColumn("note", F.lit("loaded")))
    bookings = MergedTable(table, ["id"])
    bookings.merge(
        batch := spark.createDataFrame([(5, "changed", 1, False)], REVISION_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(bookings.read())
    assert count_shuffled_scans(bookings.merged_changes(batch)) == (0, 1)


def test_full_load_overwrites_previously_merged_changes(spark, table):
    bookings = MergedTable(table, ["id"])
    bookings.start(spark.range(2).withColumn("note", F.lit("first")))
    bookings.merge(spark.createDataFrame([(0, None, 1, True)], REVISION_SCHEMA))
    table.replace(
        spark.range(2).withColumns({"note": F.lit("second"), "extra": F.lit(7)})
    )
    bookings.merge(spark.createDataFrame([(1, "changed", 2, False)], REVISION_SCHEMA))
    assert values(bookings.rows()) == [(0, "second", 7), (1, "changed", None)]


def test_scratch_tables_delete_intermediates_and_keep_result(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with ScratchTables() as scratch:
        first = scratch.store(spark.range(3))
        second = scratch.store(first.filter("id > 0"))
        scratch.keep_only(second)
        assert (exists(first), exists(second)) == (False, True)
        result = scratch.result(second)
    assert not exists(second) and values(result) == [(1,), (2,)]


def test_scratch_space_uses_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
