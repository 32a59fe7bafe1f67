"""Test SpotSigs signatures against a Python reference, and matching against brute force."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.rows import get_physical_plan, values
from tripmart.llm.fingerprints import (
    SpotSigs,
    jaccard_similarity,
    find_fingerprint_matches,
    with_fingerprint,
)


def spots(text, method=SpotSigs()):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [
        pos for pos, token in enumerate(tokens) if token not in method.anchors
    ]
    step = method.spot_distance
    length = method.chain_length
    signatures = {
        (
            tokens[pos - 1],
            *[
                tokens[i]
                for i in content_positions[n : n + step * length][step - 1 :: step]
            ],
        )
        for n, pos in enumerate(content_positions)
        if pos and tokens[pos - 1] in method.anchors
    }
    words = split_words(text)
    return signatures or {
        tuple(words[pos : pos + length + 1]) for pos in range(len(words))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    near_duplicates = [
        " ".join(
            replace_random_words(prose(size, size), rng.randrange(size // 8), variant)[
                rng.randrange(20) :
            ]
        )
        for size in (60, 100, 150, 400)
        for variant in range(12)
    ]
    return [
        *near_duplicates,
        near_duplicates[0],
        "the of",
        "no-anchor, here",
        "red green blue",
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    "method", [SpotSigs(), SpotSigs(("the", "of"), 3, spot_distance=2)]
)
def test_signature_similarity_matches_python_reference(spark, texts, method):
    long_text = " ".join(prose("long", 50_000))
    pairs = [*zip(texts, texts[1:]), (long_text, long_text[:100_000])]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    df = df.withColumns({name: method.signatures(name) for name in "ab"})
    actual = values(
        df.select(
            "n", F.size("a").alias("size"), jaccard_similarity("a", "b").alias("near")
        )
    )
    sets = [(spots(left, method), spots(right, method)) for left, right in pairs]
    assert actual == [
        (n, len(left), jaccard(left, right)) for n, (left, right) in enumerate(sets)
    ]


def test_fingerprint_ignores_case_punctuation_and_menus(spark):
    text = "The quick fox jumps over the lazy dog"
    docs = make_documents_df(
        spark, enumerate([text, f"Home | News\n{text.upper()}! Imprint", text[:-1]])
    )
    (_, original), (_, with_boilerplate), (_, truncated) = values(
        with_fingerprint(docs), "doc_id", "fingerprint"
    )
    assert original == with_boilerplate != truncated
    assert len(original) == 2 * 16


@pytest.mark.parametrize("similarity", [0.6, 0.8])
def test_matching_finds_exactly_the_similar_pairs(spark, texts, similarity):
    sets = list(map(spots, texts))
    canonical_ids = [
        sets.index(signatures) if signatures else n for n, signatures in enumerate(sets)
    ]
    expected = [
        (left, right, jaccard(sets[left], sets[right]))
        for left, right in combinations(sorted(set(canonical_ids)), 2)
        if sets[left] and jaccard(sets[left], sets[right]) >= similarity
    ]
    docs = make_documents_df(
        spark, [(0, texts[0]), *enumerate(texts), (None, texts[0])]
    )
    pairs, membership = find_fingerprint_matches(
        with_conflicting_columns(docs, "digest"), similarity
    )
    assert expected and values(pairs) == expected
    assert values(membership) == [(0, 0), *enumerate(canonical_ids), (None, None)]


def test_handles_conflicting_columns_and_empty_input_without_python_udfs(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b")]), "fingerprint", "signatures"
    )
    assert_columns_preserved(with_fingerprint(docs), docs, "fingerprint", "signatures")
    assert "Python" not in get_physical_plan(with_fingerprint(docs))
    assert [
        df.count() for df in find_fingerprint_matches(make_documents_df(spark, []))
    ] == [0, 0]
