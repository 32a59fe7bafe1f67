"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = ["the", "of", "and", "to", "in"]
LETTERS = "abcdeéklmnorst"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "a b c \x00 \x1c 😀 東京 é",
    "x" * 9000,
]


def prose(seed: object, length: int) -> list[str]:
    """Generate random words that rarely repeat and pass the quality rules as natural text."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(LETTERS, k=5))
        )
        for _ in range(length)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: object) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    positions = set(random.Random(str(seed)).sample(range(len(words)), n_edits))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text or word list, optional source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [
        dict(
            zip(
                schema.names,
                (doc_id, " ".join(text) if isinstance(text, list) else text, *rest),
            )
        )
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add sentinel columns with the given names and with names the operators use internally."""
    internal_names = (
        "facts",
        "key",
        "fields",
        "variant",
        "count",
        "row",
        "a.b",
        "rank",
        "lane",
        "draw",
    )
    return df.withColumns({name: F.lit("mine") for name in (*internal_names, *names)})


def assert_columns_preserved(
    result: DataFrame, input_df: DataFrame, *replaced: str
) -> None:
    """Assert that the columns from `with_conflicting_columns` are intact, except for `replaced`."""
    assert len(set(result.columns)) == len(result.columns)
    input_row = input_df.first().asDict()
    result_row = result.first().asDict()
    sentinel_cols = {name for name, value in input_row.items() if value == "mine"}
    assert {
        name for name, value in result_row.items() if value == "mine"
    } == sentinel_cols - set(replaced)
