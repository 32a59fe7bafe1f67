"""Turn raw documents into packed training sequences using the `tripmart.llm` operators.

Each stage consumes the full output of the previous one and is checkpointed as Parquet under
`spark.checkpoint.dir` before the next one starts. Every stage except the last preserves the input
schema, including extra columns. Nulls, empty texts and duplicate rows are handled as documented by
each operator, and empty input produces empty output.

Usage: `spark-submit corpus_pipeline.py <corpus folder> <new output folder>`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.documents import read_table
from tripmart.llm.jaccard import drop_near_duplicates
from tripmart.llm.jobs import EOD_TOKEN_ID, PACKING_VOCABULARY, SOURCE_WEIGHTS
from tripmart.llm.mixing import plan_mix
from tripmart.llm.packing import pack_pieces, tokenize_into_pieces
from tripmart.llm.quality import filter_by_quality
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.session import session_builder
from tripmart.storage.scratch import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; drop documents this empties."""
    n_removed = F.col("n_removed")
    return (
        remove_repeated_passages(
            docs.select("doc_id", "text", F.struct("*").alias("row"))
        )
        .filter((n_removed == 0) | (n_removed < F.col("n_words")))
        .select(
            F.when(n_removed > 0, _row_with_updated_text(docs))
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row each time a document is sampled."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs, with_order=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into pieces and assign each piece a position in a sequence."""
    return pack_pieces(tokenize_into_pieces(docs, PACKING_VOCABULARY, EOD_TOKEN_ID))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents.parquet` in the folder `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return scratch.result(final_stage(spark, docs, sf_dir))


def _row_with_updated_text(docs: DataFrame) -> Column:
    """Return the `row` struct with `text` updated and `n_chars` recomputed if present."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return row


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run_pipeline(
        session_builder("corpus").getOrCreate(), arguments.corpus
    ).write.parquet(arguments.output)
