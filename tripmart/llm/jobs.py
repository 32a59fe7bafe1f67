"""Jobs that run each corpus operator on a full table with production settings.

A corpus is a directory containing the tables `documents.parquet` and `pages.parquet`. Vocabulary
files are resolved against `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.columns import null_to_empty, normalize_whitespace
from tripmart.llm.documents import read_table
from tripmart.llm.html.extraction import extract_main_text
from tripmart.llm.jaccard import near_duplicate_groups
from tripmart.llm.mixing import cyclic_weights, plan_mix
from tripmart.llm.packing import SEQUENCE_TOKENS, pack_pieces, tokenize_into_pieces
from tripmart.llm.quality import BASE_RULES, evaluate_quality
from tripmart.llm.sharding import with_shard
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.llm.tokens import with_token_counts

NUM_SHARDS = 256
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
EOD_TOKEN_ID = 1


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's slot, shard and text size in bytes."""
    sharded = with_shard(read_table(spark, corpus_dir, "documents"), NUM_SHARDS)
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    return sharded.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    return plan_mix(read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS).usage()


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    pieces = tokenize_into_pieces(docs, PACKING_VOCABULARY, EOD_TOKEN_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is kept, and its failed rules."""
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, corpus_dir, "documents"))
    digest = F.sha2(normalize_whitespace("text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents connected by a word-trigram Jaccard similarity of at least 0.9."""
    groups = near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), n=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = with_token_counts(
        read_table(spark, corpus_dir, "documents"), COUNTING_VOCABULARY
    )
    over_limit = F.col("n_tokens") > SEQUENCE_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
