"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Common words mark running prose and are rare in menus and adverts. A spot signature is such an
anchor together with the chain of content words that follows it, so the set of signatures
describes what a page says rather than its frame. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import index_range, evaluate_once, null_to_empty, words
from tripmart.llm.joins import salted_join
from tripmart.llm.overlap import JaccardThreshold, block_count, candidate_pairs
from tripmart.llm.stop_words import STOP_WORDS
from tripmart.storage.scratch import ScratchTables


@dataclass(frozen=True)
class SpotSigs:
    """After one of the `anchors`, every `spot_distance`-th content word joins the chain."""

    anchors: Collection[str] = STOP_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column | str) -> Column:
        """The sorted, distinct 64-bit signatures of a text. Case and punctuation don't matter.

        Of several anchors in a row the last counts, and a chain may be cut short by the end of
        the text. A text without any spot has a chain from each of its words instead, so that
        lists and other languages are told apart too. A null or blank text has no signature.
        """
        tokens = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        spots = evaluate_once(tokens, self._spots)
        chains = evaluate_once(words(text), self._chains)
        found = evaluate_once(
            spots, lambda some: F.when(F.size(some) > 0, some).otherwise(chains)
        )
        return F.sort_array(F.array_distinct(found))

    def _spots(self, tokens: Column) -> Column:
        def from_content(places: Column) -> Column:
            def follows_anchor(at: Column) -> Column:
                return places[at] > F.coalesce(F.get(places, at - 1) + 1, F.lit(0))

            def signature(at: Column) -> Column:
                steps = range(1, self.chain_length + 1)
                chain = [
                    F.get(places, at + step * self.spot_distance - 1) for step in steps
                ]
                return F.xxhash64(
                    tokens[places[at] - 1], *(F.get(tokens, link) for link in chain)
                )

            return F.transform(
                F.filter(index_range(F.size(places)), follows_anchor), signature
            )

        anchors = list(self.anchors)
        content = F.filter(
            index_range(F.size(tokens)), lambda at: ~tokens[at].isin(anchors)
        )
        return evaluate_once(content, from_content)

    def _chains(self, found: Column) -> Column:
        return F.transform(
            found,
            lambda _, at: F.xxhash64(F.slice(found, at + 1, self.chain_length + 1)),
        )


def fingerprint(signatures: Column | str) -> Column:
    """A set of signatures as text, with 16 hexadecimal digits for each."""
    return F.concat_ws(
        "", F.transform(signatures, lambda value: F.lpad(F.hex(value), 16, "0"))
    )


def jaccard_similarity(
    one: Column | str, other: Column | str, floor: float = 0.0
) -> Column:
    """The Jaccard similarity of two sets of signatures; 1 if both are empty.

    Sets whose lengths already keep them below `floor` aren't compared, and get 0.
    """
    shorter = F.least(F.size(one), F.size(other))
    longer = F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (
        F.when(longer == 0, 1.0)
        .when(shorter / longer < floor, 0.0)
        .otherwise(evaluate_once(shared, lambda both: both / (shorter + longer - both)))
    )


def with_fingerprint(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Add the `signatures` of `text` and their `fingerprint`. Equal texts get equal ones."""
    docs = docs.withColumn("signatures", method.signatures("text"))
    return docs.withColumn("fingerprint", fingerprint("signatures"))


def find_fingerprint_matches(
    docs: DataFrame, similarity: float = 0.8, method: SpotSigs = SpotSigs()
) -> tuple[DataFrame, DataFrame]:
    """All pairs of documents whose signatures reach the Jaccard `similarity`.

    Returns the pairs of representatives (`doc_id` <= `other_doc_id`, `likeness`) and each row's
    `representative`, the smallest `doc_id` with the same signatures. A row without signatures or
    without an id matches nothing and stands for itself.

    Sets are partitioned by length so that partners lie in a few neighbouring partitions. There
    they meet through their rarest signatures, and only if the rest of both could still suffice.
    """
    threshold = JaccardThreshold(similarity)
    takes_part = F.col("doc_id").isNotNull() & (F.size("signatures") > 0)
    digest = F.when(takes_part, F.unhex(F.md5("fingerprint"))).alias("digest")
    with ScratchTables() as steps:
        rows = steps.store(
            with_fingerprint(docs, method).select("doc_id", digest, "signatures")
        )
        sets = steps.store(
            rows.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("leader"),
                F.first("signatures").alias("signatures"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        postings = _build_postings(steps, sets, threshold)
        one = sets.select("set_id", "leader", "signatures")
        pairs = (
            candidate_pairs(postings, postings, "signature", threshold)
            .join(one, "set_id")
            .join(one.toDF("other_id", "other", "other_signatures"), "other_id")
            .select(
                F.least("leader", "other").alias("doc_id"),
                F.greatest("leader", "other").alias("other_doc_id"),
                jaccard_similarity("signatures", "other_signatures", similarity).alias(
                    "likeness"
                ),
            )
            .filter(F.col("likeness") >= similarity)
        )
        leaders = sets.select("digest", "leader")
        membership = salted_join(rows, leaders, ["digest"], ["doc_id"], "left").select(
            "doc_id", F.coalesce("leader", "doc_id").alias("representative")
        )
        return steps.result(pairs), steps.result(membership)


def _build_postings(
    steps: ScratchTables, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """List each set under the signatures that can be a first match."""
    items = sets.select(
        "set_id",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared = steps.store(items.groupBy("signature").count().filter(F.col("count") > 1))
    common_first = Window.partitionBy("set_id").orderBy(F.desc("count"), "signature")
    return steps.store(
        salted_join(items, shared, ["signature"], ["set_id"])
        .withColumn("rest", F.row_number().over(common_first))
        .filter(F.col("rest") >= threshold.least_overlap(F.col("size")))
        .select(
            "signature",
            block_count(F.col("count")),
            "set_id",
            "size",
            F.col("set_id").alias("group"),
            "rest",
        )
    )
