"""Test that the slot table is balanced and stable, and assigns rows to shards without a shuffle."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan, values
from tripmart.llm.sharding import TABLE_SIZE, build_slot_table, with_shard, write_shards


def test_slot_table_is_balanced_and_independent_of_shard_order():
    table = build_slot_table(range(100))
    assert set(Counter(table).values()) == {TABLE_SIZE // 100, TABLE_SIZE // 100 + 1}
    assert table == build_slot_table(range(99, -1, -1))


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(range(50))
    after = build_slot_table([n for n in range(50) if n != 7])
    assert (
        sum(old != new for old, new in zip(before, after) if old != 7)
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 1)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_rows_are_sharded_evenly_by_slot_table_without_shuffle(spark, as_if_large):
    sharded = with_shard(
        spark.range(20_000).toDF("doc_id"), [3, 5, 8, 13], table_size=251
    )
    table = build_slot_table([3, 5, 8, 13], 251)
    rows = sharded.collect()
    assert all(table[row.slot] == row.shard for row in rows)
    assert all(
        4_700 < count < 5_300 for count in Counter(row.shard for row in rows).values()
    )
    assert not any(
        keyword in get_physical_plan(sharded)
        for keyword in ("hashpartitioning", "Python", "RDD")
    )


def test_edge_case_rows_are_sharded_and_round_trip_through_parquet(spark, tmp_path):
    docs = make_documents_df(
        spark, zip([None, None, 1, 1, 2, 2**63 - 1, -(2**63)], EDGE_CASE_TEXTS)
    )
    sharded = with_shard(docs, 4)
    assert (sharded.count(), sharded.select("doc_id", "shard").distinct().count()) == (
        7,
        5,
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert values(spark.read.parquet(str(tmp_path / "shards"))) == values(sharded)


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "a")]), "slot", "shard"
    )
    assert_columns_preserved(with_shard(docs, 3), docs, "slot", "shard")
    assert with_shard(make_documents_df(spark, []), 3).collect() == []
