"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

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
from tripmart.llm import jaccard
from tripmart.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)


def shingles(text, n):
    words = [
        word.encode().lower()
        for word in (text if isinstance(text, list) else split_words(text))
    ]
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + n]) for i in starts)


def brute_force_pairs(sets, similarity):
    return [
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and len(sets[left] & sets[right])
        >= Fraction(str(similarity)) * len(sets[left] | sets[right])
    ]


def brute_force_groups(rows, n, similarity):
    sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right, _ in brute_force_pairs(sets, similarity):
        groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return sorted((doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets)


@pytest.fixture(scope="module")
def rows():
    """Generate near-threshold groups, a transitive chain, a shared passage, tiny sets and edge cases."""
    rng = random.Random(0)
    chain_words = prose("chain", 400)
    texts = [
        replace_random_words(
            prose(size, 40 * size), rng.randrange(2 * size), variant % 7
        )[rng.randrange(9) :]
        for size in range(1, 6)
        for variant in range(14)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 5)]
    texts += [prose("passage", 90) + prose(("own", n), n) for n in range(0, 40, 2)]
    texts += [rng.choices("abAB", k=rng.randrange(1, 14)) for _ in range(40)]
    texts += [
        prose("huge", 30_000),
        replace_random_words(prose("huge", 30_000), 50, 0),
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "n, similarity, fragments", [(3, 0.9, 8), (5, 0.8, 3), (1, 0.5, 1)]
)
def test_groups_match_brute_force(spark, rows, n, similarity, fragments):
    groups = near_duplicate_groups(
        make_documents_df(spark, rows), n, similarity, fragments
    )
    assert values(groups, "doc_id", "n_shingles", "component_id") == brute_force_groups(
        rows, n, similarity
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr("tripmart.llm.overlap.SETS_PER_BLOCK", 3)
    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    canonical_ids = {
        d: min(o for o in sets if sets[o] == sets[d]) if sets[d] else d for d in sets
    }
    pairs, membership = find_similar_pairs(make_documents_df(spark, rows))
    assert values(membership) == sorted(canonical_ids.items())
    expected = brute_force_pairs(
        {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}, 0.8
    )
    assert values(pairs, "doc_id", "other_doc_id", "n_shared") == expected


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    near_duplicates = [
        (n, replace_random_words(prose("crowd", 300), n % 3, n)) for n in range(900)
    ]
    groups = near_duplicate_groups(make_documents_df(spark, near_duplicates))
    assert values(groups, "component_id") == [(0,)] * 900
    assert sum(pair_counts) < 2 * 900


def test_groups_match_brute_force_when_hot_keys_are_salted(spark, as_if_large):
    texts = [prose("copy", 30)] * 60 + [
        replace_random_words(prose("near", 70), 1 + n % 2, n) for n in range(60)
    ]
    rows = list(enumerate(texts + [prose(n, 20) for n in range(60)]))
    groups = near_duplicate_groups(make_documents_df(spark, rows))
    assert values(groups, "doc_id", "n_shingles", "component_id") == brute_force_groups(
        rows, 5, 0.8
    )


def test_uses_inclusive_threshold_and_handles_duplicate_and_null_ids(spark):
    ten_words = list("abcdefghij")
    unrelated = prose(0, 30)
    rows = [
        (1, ten_words),
        (1, ten_words),
        (2, ten_words[:9]),
        (2, unrelated),
        (3, ten_words[2:]),
        (None, ten_words),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "size", "digest", "own"
    )
    deduplicated = drop_near_duplicates(docs, n=1, similarity=0.9)
    actual = [
        (doc_id, len(split_words(text)))
        for doc_id, text in values(deduplicated, "doc_id", "text")
    ]
    assert actual == [(1, 10), (2, 30), (3, 8), (4, 0), (None, 10)]
    assert_columns_preserved(deduplicated, docs)


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_removes_duplicate_rows(spark):
    text_a = " ".join(prose(0, 80))
    text_b = " ".join(prose(1, 80))
    rows = [
        (1, text_a, "a"),
        (1, text_a, "b"),
        (2, text_a),
        (None, text_b),
        (3, None),
    ] * 20
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert values(deduplicated, "doc_id", "text") == [
        (1, text_a),
        (3, None),
        (None, text_b),
    ]
    assert deduplicated.dtypes == docs.dtypes
