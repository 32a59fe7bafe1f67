"""Test quality metrics against a Python reference, and filtering against labelled documents."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.rows import get_physical_plan, values
from tripmart.llm.quality import QualityRule, evaluate_quality, filter_by_quality


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "ab ", "a\n", "\n", "\r\n", "#", "<é> ", "😀\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "a bc d e f ab c d e f",
        " ".join(prose(0, 50_000) * 2),
    ]
    evaluated = evaluate_quality(make_documents_df(spark, enumerate(texts)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(evaluated, *columns) == [
        (n, *brute_force_metrics(text)) for n, text in enumerate(texts)
    ]


def test_low_quality_documents_fail_expected_rules(spark):
    # The low-quality examples below are synthetic.
    clean = prose(0, 100)
    lines = [" ".join(clean[i : i + 10]) for i in range(0, 100, 10)]
    cases = {
        "too_short": clean[:9],
        "repeated_phrases": clean + clean[:12],
        "word_length": [word * 9 for word in clean],
        "symbols": [word + "##" for word in clean],
        "stutter": [word for word in clean for _ in range(4)],
        "few_letters": clean[:20] + list(map(str, range(1000, 1080))),
        "shouting": [word.upper() for word in clean],
        "few_stop_words": [word + "s" for word in clean],
        "repeated_lines": " ".join(clean) + "\nhome" * 5,
        "bullet_list": "\n".join("- " + line for line in lines),
        "teasers": "\n".join(line + "... " for line in lines),
    }
    docs = make_documents_df(spark, enumerate([clean, *cases.values()]))
    failed_rules = [
        rules for _, rules in values(evaluate_quality(docs), "doc_id", "failed_rules")
    ]
    assert failed_rules[0] == []
    assert [
        name for name, rules in zip(cases, failed_rules[1:]) if name in rules
    ] == list(cases)
    assert values(filter_by_quality(docs), "doc_id") == [(0,)]


def test_ratio_bounds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.1, at_most=0.3)
    ]
    docs = make_documents_df(
        spark, [(n, "a " * 9 + "b" + "#" * n) for n in range(5)] + [(None, None)] * 2
    )
    assert values(filter_by_quality(docs, rules), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (None,),
        (None,),
    ]


def test_filter_decisions_agree_with_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet")
        for n in ("documents", "labels")
    )
    evaluated = evaluate_quality(docs).join(labels, "doc_id").filter("n_words >= 10")
    pass_rates = dict(
        evaluated.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_rules_run_without_python_udfs_or_shuffle(spark, sample_export):
    plan = get_physical_plan(
        evaluate_quality(spark.read.parquet(f"{sample_export}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, prose(0, 20))]), "kept", "n_words", "words"
    )
    assert_columns_preserved(evaluate_quality(docs), docs, "kept", "n_words")
    assert_columns_preserved(filter_by_quality(docs), docs)
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
