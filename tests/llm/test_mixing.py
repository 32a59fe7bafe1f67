"""Test that source mixing meets its targets, interleaves proportionally and is deterministic."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.rows import planned_as_if_large, values
from tripmart.llm.mixing import cyclic_weights, weights_by_name, plan_mix


def corpus(**doc_counts):
    """Generate the given number of ten-word documents for each source."""
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    return [(doc_id, ["word"] * 10, source) for doc_id, source in enumerate(sources)]


def test_redistributes_excess_budget_from_capped_sources(spark):
    mix = plan_mix(
        make_documents_df(spark, corpus(a=2, b=10, c=40, d=148)),
        cyclic_weights(5, 2, 1),
    )
    # a is capped immediately, and b after receiving its share of a's excess. c and d split the rest 1:5.
    targets = dict(mix.usage().select("source", "target").distinct().collect())
    assert targets == pytest.approx(
        {"a": 60, "b": 300, "c": 1640 / 6, "d": 1640 * 5 / 6}
    )
    sampled_words = dict(mix.usage().groupBy("source").sum("taken").collect())
    assert sampled_words == {"a": 60, "b": 300, "c": 270, "d": 1370}


def test_interleaves_sources_in_target_proportions(spark, as_if_large):
    docs = make_documents_df(spark, corpus(a=200, b=200, c=50))
    mixed = plan_mix(docs, weights_by_name({"a": 3, "b": 1}), budget=2000).apply(docs)
    offsets, sources, ids = zip(*values(mixed, "mix_offset", "source", "doc_id"))
    assert offsets == tuple(range(0, 2000, 10))
    assert "".join(sources) == "aaab" * 50
    assert len(set(ids)) == 200 and list(ids[3::4]) != sorted(ids[3::4])


def test_variable_length_documents_approximate_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["Z", "", "é", "😀", "～", None]
    rows = [
        (n, ["w"] * rng.choice([0, 1, 7, 30, 90]), rng.choice(sources))
        for n in range(400)
    ]
    rows += [(400, None, "silent"), (401, ["w"] * 20_000, "long")]
    mix = plan_mix(make_documents_df(spark, rows), cyclic_weights(5, 2, 1))
    usage = mix.usage().collect()
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in usage)
    assert all(abs(sampled_words[r.source] - r.target) < max(r.size, 90) for r in usage)

    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert targets["😀"] == pytest.approx(
        min(2 * targets["hot"], 3 * sum(r.size for r in usage if r.source == "😀"))
    )

    offsets, texts = zip(
        *values(mix.apply(make_documents_df(spark, rows)), "mix_offset", "text")
    )
    assert list(offsets) == list(
        accumulate((len(split_words(t)) for t in texts[:-1]), initial=0)
    )
    with planned_as_if_large(spark):
        repartitioned_mix = plan_mix(
            make_documents_df(spark, rows[::-1], partitions=7), cyclic_weights(5, 2, 1)
        )
    assert values(repartitioned_mix.schedule) == values(mix.schedule)


def test_mix_includes_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d", None),
        (None, None, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "epoch", "size", "weight", "queue"
    )
    mix = plan_mix(docs, cyclic_weights(1), budget=1000, max_epochs=2)
    usage = values(mix.usage(), "doc_id", "size", "taken")
    assert usage == [(1, 1, 2), (1, 2, 4), (1, 2, 4), (None, 0, 0), (None, 1, 2)]
    assert Counter(row.text for row in mix.apply(docs).collect()) == {
        "a b": 4,
        "c": 2,
        "d": 2,
    }
    assert_columns_preserved(mix.apply(docs), docs, "epoch")


def test_many_documents_with_null_ids_do_not_collide(spark):
    docs = spark.range(400_000).select(
        F.lit(None).cast("bigint").alias("doc_id"),
        F.md5(F.col("id").cast("string")).alias("text"),
        (F.col("id") % 7).cast("string").alias("source"),
    )
    docs = docs.union(make_documents_df(spark, [(1, "s", None), (1, None, "s")]))
    mix = plan_mix(docs, cyclic_weights(1), max_epochs=1)
    assert values(mix.usage().groupBy("size", "taken").count()) == [
        (0, 0, 1),
        (1, 1, 400_001),
    ]
    assert mix.apply(docs).count() == 400_001


def test_copies_of_heavily_duplicated_row_are_sampled_individually(spark, as_if_large):
    rows = [*corpus(a=300, b=300), *[(-1, ["copy"] * 10, "a")] * 300]
    docs = make_documents_df(spark, rows).withColumns(
        {
            "tags": F.create_map(F.lit("from"), "source"),
            "json": F.parse_json(F.lit("{}")),
        }
    )
    mix = plan_mix(docs, cyclic_weights(1), budget=4000)
    assert values(mix.usage().groupBy("source").sum("taken")) == [
        ("a", 2000),
        ("b", 2000),
    ]
    assert mix.usage().count() == len(rows)

    offsets, sources, ids = zip(
        *values(mix.apply(docs), "mix_offset", "source", "doc_id")
    )
    assert offsets == tuple(range(0, 4000, 10)) and "".join(sources) == "ab" * 200
    assert all(30 < half.count(-1) < 70 for half in (ids[:200], ids[200:]))
    repartitioned_mix = plan_mix(
        make_documents_df(spark, rows[::-1], partitions=5),
        cyclic_weights(1),
        budget=4000,
    )
    assert values(repartitioned_mix.schedule) == values(mix.schedule)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "s")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(make_documents_df(spark, rows), cyclic_weights(5, 2, 1))
    assert values(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.schedule.collect() == []
