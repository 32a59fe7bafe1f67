"""Tests for token counting and sequence packing against reference tokenizers on unsplit texts."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.rows import values
from tripmart.llm.kernels import word_cache
from tripmart.llm.kernels.encoders import WordEncoder, load_encoder
from tripmart.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from tripmart.llm.tokens import with_token_counts
from tripmart.session import changed_settings

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def reference_token_ids(vocabulary, texts):
    path, texts = str(Path(os.environ["TOKENIZER_DIR"], vocabulary)), [
        text or "" for text in texts
    ]
    if vocabulary == PIECES:
        return SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def texts():
    """Synthetic texts that stress splitting: mixed whitespace, marks and special tokens."""
    rng = random.Random(0)
    fragments = [
        *"`    \n\r\t\x0b\x1c\x85 ▁́.,1'sΣİ東😀",
        "the",
        "Café",
        "<s>",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)
    ]
    return [*random_texts, *EDGE_CASE_TEXTS, " ".join(prose(0, 60_000))]


@pytest.mark.parametrize("vocabulary", [PIECES, WORDS, BYTES])
@pytest.mark.parametrize("part_bytes", [1, 4096])
def test_splitting_preserves_token_counts(spark, texts, vocabulary, part_bytes):
    counts_df = with_token_counts(
        make_documents_df(spark, enumerate(texts)), vocabulary, part_bytes
    )
    expected = zip(range(len(texts)), texts, reference_token_ids(vocabulary, texts))
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        (doc_id, len((text or "").encode()), len(ids)) for doc_id, text, ids in expected
    ]


@pytest.mark.parametrize("slots", [7, word_cache.SLOTS])
def test_word_cache_preserves_token_ids(texts, monkeypatch, slots):
    monkeypatch.setattr(word_cache, "SLOTS", slots)
    texts = [
        *texts,
        "a a\x00 a\x00\x00",
        "y" * 24,
        "y" * 25,
        "y" * 280,
        "1234567890 12345678901",
    ] * 2
    encoder = load_encoder(WORDS)
    encoded = [ids for text in texts for ids in encoder.encode([(text or "").encode()])]
    assert isinstance(encoder, WordEncoder)
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded
    ] == reference_token_ids(WORDS, texts)


@pytest.mark.parametrize("vocabulary", [PIECES, WORDS, BYTES])
def test_splitting_non_latin_text_preserves_token_ids(vocabulary):
    rng = random.Random(0)
    encoder = load_encoder(vocabulary)
    non_ascii_words = ["слово", "ΟΔΟΣ", "كلمة", "शब्द", "단어", "東京", "é", "٣"]
    edge_case_fragments = [
        " ",
        " ",
        " ",
        "▁",
        "\xa0",
        "\u3000",
        "\u0301",
        "\u037a",
        "\x85",
        "\n",
        "😀",
        "'s",
    ]
    texts = [" ".join(rng.choices(non_ascii_words, k=2000))]
    texts += ["".join(rng.choices(non_ascii_words + edge_case_fragments, k=9000))]
    parts_by_text = [list(encoder.split(text.encode(), 1)) for text in texts]
    assert len(parts_by_text[0]) == 2000
    actual = [
        np.frombuffer(b"".join(encoder.encode(parts)), "<u4").tolist()
        for parts in parts_by_text
    ]
    assert actual == reference_token_ids(vocabulary, texts)


def test_token_counts_handle_conflicting_columns_duplicates_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a b")] * 2), "n_tokens"
    )
    assert_columns_preserved(with_token_counts(docs_df, PIECES), docs_df, "n_tokens")
    assert values(with_token_counts(docs_df, PIECES), "n_tokens") == [(2,), (2,)]
    assert with_token_counts(make_documents_df(spark, []), PIECES).collect() == []


@given(st.lists(st.integers(1, 24), max_size=120))
@settings(deadline=None, database=None)
def test_slot_plan_matches_best_fit_decreasing(lengths):
    expected_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in expected_sizes if size + length <= 24), default=0
        )
        if best_fit:
            expected_sizes.remove(best_fit)
        expected_sizes.append(best_fit + length)

    planned_sizes = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        for slot_index in range(slots.end_rank - slots.first_rank):
            planned_sizes[
                slots.first_sequence + slot_index // slots.per_sequence
            ] += slots.length
    assert sorted(planned_sizes.values()) == sorted(expected_sizes)
    assert sorted(planned_sizes) == list(range(len(expected_sizes)))


def test_documents_round_trip_through_packed_sequences(spark, texts, as_if_large):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, enumerate(texts)), WORDS, 1, 128),
        128,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 128 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(restored.values()) == [
        [*ids, 1] for ids in reference_token_ids(WORDS, texts)
    ]

    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 128 and len(lengths) <= 1.01 * sum(lengths) / 128


def test_assigns_unique_slots_and_nulls_for_invalid_lengths(spark):
    rows = [(None, 3)] * 40 + [(1, 1)] * 20 + [(2, 0), (3, 8), (4, None)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, length int"), "offset", "slot"
    )
    packed_df = pack_pieces(pieces_df, 7)
    expected_slots = [
        (sequence_id, offset) for sequence_id in range(20) for offset in (0, 3, 6)
    ]
    assert (
        values(packed_df, "sequence_id", "offset")
        == expected_slots + [(None, None)] * 3
    )
    assert_columns_preserved(packed_df, pieces_df, "offset")


def test_packing_distributes_heavily_duplicated_row_across_partitions(
    spark, as_if_large
):
    pieces_df = spark.range(4000).selectExpr(
        "0 AS doc_id", "2 AS length", "parse_json('1') AS json"
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        packed_df = pack_pieces(pieces_df, 4).selectExpr(
            "sequence_id", "offset", "spark_partition_id()"
        )
        sequence_ids, offsets, partition_ids = zip(*sorted(packed_df.collect()))
    assert list(zip(sequence_ids, offsets)) == [
        (n, offset) for n in range(2000) for offset in (0, 2)
    ]
    assert max(Counter(partition_ids).values()) < 2000


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), WORDS, 1)
        ).collect()
        == []
    )
