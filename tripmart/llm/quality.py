"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Each rule bounds either a count from `text_counts` or the ratio of two counts. Evaluation needs no
shuffle and runs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import (
    WHITESPACE_CHARS,
    index_range,
    evaluate_once,
    null_to_empty,
    with_struct_fields,
    words,
)
from tripmart.llm.stop_words import STOP_WORDS

REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRule:
    """Bounds on the metric named by `count`, optionally divided by the metric named by `per`.

    Ratios are unreliable for short texts, so texts with fewer than `from_words` words always pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Return whether `counts` violates the rule.

        Uses integer arithmetic, so a ratio exactly at a bound passes, as does 0 / 0.
        """
        numerator = counts[self.count]
        denominator = counts[self.per] if self.per else F.lit(1)
        violated = F.lit(False)
        for bound, sign in ((self.at_least, -1), (self.at_most, 1)):
            if bound is not None:
                bound_num, bound_denom = (
                    Fraction(bound).limit_denominator(10**6).as_integer_ratio()
                )
                violated |= (
                    numerator * bound_denom - denominator * bound_num
                ) * sign > 0
        return violated & (counts["n_words"] >= self.from_words)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.2),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.25),
    QualityRule("stutter", "n_stutter_words", per="n_words", at_most=0.5),
    QualityRule("few_letters", "n_lettered_words", per="n_words", at_least=0.6),
    QualityRule("shouting", "n_shouted_words", per="n_words", at_most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.02, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule(
        "bullet_list", "n_bullet_lines", per="n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "teasers", "n_ellipsis_lines", per="n_lines", at_most=0.5, from_words=50
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_counts` of `text`, the names of the `failed_rules`, and a `kept` flag.

    Rows are evaluated independently, so duplicates get the same result. All counts are zero for a
    null or empty text.
    """

    def apply_rules(counts: Column) -> Column:
        violations = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs, evaluate_once(text_counts(F.col("text"), stop_words), apply_rules)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that `evaluate_quality` would mark as `kept`, preserving the input schema."""

    def passes_rules(counts: Column) -> Column:
        return ~F.array_contains(
            F.array(F.lit(False), *(r.is_broken(counts) for r in rules)), True
        )

    return docs.filter(evaluate_once(text_counts(F.col("text")), passes_rules))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference.

    - `n_words`, `word_chars`: words and their code points. `n_symbols`: the characters `#*$%&|<>`.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `n_stutter_words`: words identical to the previous word.
    - `n_stop_words`, `n_lettered_words` (contain a letter), `n_shouted_words` (start with two
      uppercase letters).
    - `n_lines`: non-blank lines. Of these, `n_dup_lines` duplicate an earlier line,
      `n_bullet_lines` start with a bullet, and `n_ellipsis_lines` end with an ellipsis.
    """
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        fields = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_repeat_words": evaluate_once(
                _ngram_hashes(tokens), _count_repeated_ngram_words
            ),
            "n_stutter_words": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(_spellings(stop_words)))
            ),
            "n_lettered_words": count_matches(rf"\p{{L}}[^{WHITESPACE_CHARS}]*+"),
            "n_shouted_words": count_matches(
                rf"\p{{Lu}}(?<![^{WHITESPACE_CHARS}].)\p{{Lu}}"
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return evaluate_once(
        F.struct(words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _spellings(stop_words: Collection[str]) -> list[str]:
    return sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )


def _ends_with_ellipsis(line: Column) -> Column:
    line = F.rtrim(line, F.lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _ngram_hashes(tokens: Column) -> Column:
    return F.transform(
        index_range(F.size(tokens) - REPEAT_NGRAM_SIZE + 1),
        lambda i: F.xxhash64(
            *(tokens[i + offset] for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )


def _count_repeated_ngram_words(hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Duplicates are located by sorting on the hash. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
    ).otherwise(0)
