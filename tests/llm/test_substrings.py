"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.rows import values
from tripmart.llm.kernels.recompression import find_spanning_symbols
from tripmart.llm.kernels.words import Words
from tripmart.llm.substrings import remove_repeated_passages

small_vocab_words = st.lists(
    st.sampled_from(["a", "a", "b", "c", "a b", "a b a b"]), max_size=60
)


def brute_force_dedup(rows, window):
    def sliding_windows(words):
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for passage in sliding_windows(split_words(text)):
            min_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for pos, passage in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            if min_doc_ids[passage] < doc_id:
                removed.update(range(pos, pos + window))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), len(removed), sorted(removed), remaining_words


def check(spark, rows, window, partitions=3):
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [pos for span in row.removed_spans for pos in range(*span)],
            split_words(row.text),
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows, partitions), window
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)
    return actual


@given(st.lists(st.none() | st.text(" \n\x0b\x1c\x00ab é😀", max_size=90), min_size=1))
@settings(deadline=None, database=None)
def test_word_ids_match_if_and_only_if_words_match(texts):
    expected = [word for text in texts for word in split_words(text)]
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.names())))
        == len(set(expected))
        == len(set(words.names()))
    )


@given(
    small_vocab_words,
    st.lists(small_vocab_words, min_size=4, max_size=4),
    st.integers(1, 5),
)
@settings(max_examples=300, deadline=None, database=None)
def test_interior_symbols_are_independent_of_context(passage, contexts, min_words):
    def get_interior_symbols(prefix, suffix):
        start = len(" ".join(prefix).split())
        end = start + len(" ".join(passage).split())
        symbols = find_spanning_symbols(
            Words(pa.array([" ".join(prefix + passage + suffix)])), min_words, 30
        )
        symbols = symbols.at((symbols.low >= start) & (symbols.high <= end))
        return set(
            zip(
                symbols.name,
                symbols.start - start,
                symbols.low - start,
                symbols.high - start,
            )
        )

    assert get_interior_symbols(*contexts[:2]) == get_interior_symbols(*contexts[2:])


def test_spanning_symbol_count_is_far_below_word_count():
    symbols = find_spanning_symbols(Words(pa.array([" ".join(prose(0, 5000))])), 8, 50)
    assert 200 < len(np.unique(symbols.name)) < 500


def test_removes_only_passages_of_at_least_fifty_words(spark):
    shared = prose("shared", 400)
    rows = [
        (-(2**63), shared),
        (2**63 - 1, shared),
        (3, replace_random_words(shared, 4, 1)),
    ]
    rows += [
        (n, [*prose(n, n), f"<{n}", *shared[n : 2 * n], f"{n}>"]) for n in range(44, 60)
    ]
    rows += [(70, prose("twice", 60) * 2), (71, prose("long", 60_000) + shared[:50])]
    removed_counts = {
        doc_id: n_removed for doc_id, _, n_removed, *_ in check(spark, rows, 50)
    }
    assert [removed_counts[n] for n in (-(2**63), 49, 50, 70, 71, 2**63 - 1)] == [
        0,
        0,
        50,
        0,
        50,
        400,
    ]


@pytest.mark.parametrize("window", [1, 12, 50])
def test_runs_and_periodic_texts_match_reference(spark, window):
    rng = random.Random(window)
    patterns = [["a"], ["b"], ["a", "b"], ["a", "b", "c"], prose(0, 7), prose(1, 30)]

    def generate_text():
        return [
            word
            for _ in range(5)
            for word in rng.choice(patterns) * rng.choice([1, 2, 9, 60])
        ]

    check(spark, [(doc_id, generate_text()) for doc_id in range(40)], window)


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark, as_if_large):
    text_a, text_b = prose(1, 80), prose(2, 80)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
    ]
    check(spark, rows + list(enumerate(EDGE_CASE_TEXTS * 2, start=10)), 50)


def test_passage_in_every_partition_is_kept_only_for_lowest_id(spark, as_if_large):
    passage = prose("popular", 51)
    rows = [(n // 2, [f"<{n}", *passage, f"{n}>"]) for n in range(80)]
    actual = check(spark, rows, 50, partitions=16)
    assert [doc_id for doc_id, _, n_removed, *_ in actual if not n_removed] == [0, 0]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["x y", " a\tb x\ny\nc ", "x y\n\nd", "e  x y ", "x y", None, " "]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts), 1), window=2
    )
    remaining_texts = [text for _, text in values(result_df, "doc_id", "text")]
    assert remaining_texts == ["x y", " a\tb\nc ", "d", "e", "", None, " "]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b")]), "n_words", "starts", "cleared"
    )
    result_df = remove_repeated_passages(docs_df)
    assert_columns_preserved(result_df, docs_df, "n_words")
    empty_df = remove_repeated_passages(docs_df.limit(0))
    assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)
