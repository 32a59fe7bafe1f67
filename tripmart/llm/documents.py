"""Read corpus tables and join per-document results back to their rows after a shuffle.

Ids should be unique, but crawled data has duplicate and missing ids. Rows are therefore keyed by
`doc_id` and `variant`, a 64-bit content hash. This prevents results for one text from being
applied to another with the same id, even if millions of rows share that id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.columns import hashable_columns, unique_column_name
from tripmart.operators.sizing import TINY_BYTES, estimated_bytes

KEY = ("doc_id", "variant")

# Executors and their Python workers both retain the memory allocated for their largest batch.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Spark's minimum file split size. Text processing benefits from much smaller partitions.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it if it is too small for the scan to use all cores."""
    df = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = TINY_BYTES < estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def variant_hash(content_columns: Sequence[str] = ("text",)) -> Column:
    # Spark's hash functions skip nulls, so include a null flag for each column.
    return F.xxhash64(*content_columns, *map(F.isnull, content_columns)).alias(
        "variant"
    )


def row_key(content_columns: Sequence[str] = ("text",)) -> Column:
    """Return the document's `KEY` as a struct, which makes id comparisons null-safe."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), variant_hash(content_columns)
    )


def deduplicate_by_key(
    docs: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Deduplicate by id and `content_columns`, choosing the row to keep deterministically.

    Partial aggregation drops duplicates before the shuffle, so heavily skewed keys are safe.
    """
    selected_row = F.min_by(F.struct("*"), F.xxhash64(*hashable_columns(docs)))
    return (
        docs.groupBy(row_key(content_columns))
        .agg(selected_row.alias("row"))
        .select("row.*")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and `text` for each row."""
    return docs.select(F.col("doc_id").cast("bigint"), variant_hash(), "text")


def join_as_struct(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `results` to `docs` on `KEY` as a struct column. Return (DataFrame, column name)."""
    struct_col = unique_column_name(docs, "facts")
    key_col = unique_column_name(docs, "key")
    value_columns = [column for column in results.columns if column not in KEY]
    keyed_results = results.select(
        F.struct(*KEY).alias(key_col), F.struct(*value_columns).alias(struct_col)
    )
    return (
        docs.join(keyed_results, row_key() == F.col(key_col), how).drop(key_col),
        struct_col,
    )
