"""Test the pipeline on a synthetic corpus and the jobs on sample data."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.rows import values
from tripmart.llm import definitions, jobs
from tripmart.storage.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)


def make_synthetic_corpus(spark):
    """Build clean documents plus spam, an exact duplicate, a near-duplicate and two repeated passages."""
    rows = [(n, prose(n, 200), "large" if n else "a small one") for n in range(12)]
    rows += [
        (20, "buy $$$ now ### " * 30, "large"),
        (21, prose(1, 200), "large"),
        (22, replace_random_words(prose(2, 200), 2, 0), None),
        (23, prose("own", 150) + prose(3, 200)[:60], None),
        (24, prose(4, 200)[:70], "large"),
    ]
    return make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    results = [make_synthetic_corpus(spark)]
    for stage in STAGES.values():
        results.append(materialize(stage(spark, results[-1], "")))
    docs, filtered, deduplicated, trimmed, mixed, packed = results
    assert all(df.dtypes == docs.dtypes for df in results[:-1])

    def collect_ids(df):
        return [doc_id for (doc_id,) in values(df, "doc_id")]

    assert collect_ids(filtered) == [*range(12), 21, 22, 23, 24]
    assert collect_ids(deduplicated) == [*range(12), 23, 24]
    unique_text = " ".join(prose("own", 150))
    assert values(trimmed) == [
        *values(docs)[:12],
        (23, unique_text, None, len(unique_text)),
    ]
    assert Counter(collect_ids(mixed))[0] == 3 and set(values(mixed)) <= set(
        values(trimmed)
    )
    assert collect_ids(packed) == collect_ids(mixed)

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert values(corpus_pipeline.run_pipeline(spark, str(tmp_path))) == values(packed)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, prose(0, 60)), (9, prose(1, 20_000), "s")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "n_words",
        "n_removed",
        "kept",
        "epoch",
        "length",
    )
    result = STAGES[name](spark, docs, "")
    row_count = result.filter("doc_id = 9").count()
    assert row_count == 1 if name == "ngram_jaccard_join" else row_count >= 2
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        assert_columns_preserved(result, docs)
    assert STAGES[name](spark, make_documents_df(spark, []), "").collect() == []


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (jobs.near_copy_groups, definitions.NEAR_COPY_GROUPS_SQL),
    ],
    ids=["repeated_passages", "near_copy_groups"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            job(spark, f"{data_dir}/sf0.01").collect(), connection.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_shards,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.quality_verdicts,
        jobs.token_counts,
    ],
)
def test_job_covers_every_document(spark, sample_export, job):
    docs = spark.read.parquet(f"{sample_export}/documents.parquet")
    assert set(values(job(spark, sample_export), "doc_id")) == set(
        values(docs, "doc_id")
    )
