"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017): n-grams are ordered globally, rarest first, and the ordering is range-partitioned into
fragments of equal weight. This splits each set into one segment per fragment. The overlap of a pair
is computed per fragment, and the partial counts are summed.

Three optimizations reduce the number of candidate pairs without introducing false negatives:

- Documents with too many unshared n-grams cannot match and are pruned. Counting a hash-based
  sample of the n-grams is enough to prove this for most documents.
- Identical sets are deduplicated before the join.
- Prefix filtering pairs two sets only if they share one of their rarest n-grams.

N-grams are compared by hash, and sets by a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import (
    KEY,
    SMALL_ARROW_BATCH_CONF,
    join_as_struct,
    select_keyed_texts,
    deduplicate_by_key,
)
from tripmart.llm.joins import salted_join
from tripmart.llm.kernels.shingles import ngram_hash_sets
from tripmart.llm.kernels.words import split_batches_by_bytes
from tripmart.llm.overlap import JaccardThreshold, block_count, candidate_pairs
from tripmart.operators.components import connected_components
from tripmart.storage.scratch import ScratchTables

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8
NUM_FRAGMENTS = 8

# The n-gram sample is sized to prune documents with at least this fraction of unshared n-grams.
_UNIQUE_SHARE_TO_DETECT = 0.65
# An n-gram's global rank is its frequency class, followed by this many bits of its hash.
_HASH_BITS = 57


def near_duplicate_groups(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    similarity: float = SIMILARITY_THRESHOLD,
    num_fragments: int = NUM_FRAGMENTS,
) -> DataFrame:
    """Return `doc_id`, `variant`, `n_shingles` and `component_id` for each row of `docs`.

    Two documents match if their sets of word `n`-grams, with A-Z lowercased, reach the Jaccard
    `similarity`. A text with fewer than `n` words is treated as a single n-gram. `component_id` is
    the smallest id in the connected component. Null texts and texts without words never match.
    Duplicate rows are preserved. Rows with a null id are not matched and get a null component.

    Each set is first compared with the hub of each of its posting lists, which connects a large
    cluster of near-duplicates in linear time. Candidate pairs that span different components are
    then compared in a second pass.
    """
    threshold = JaccardThreshold(similarity)
    with ScratchTables(SMALL_ARROW_BATCH_CONF) as scratch:
        members, segments = _partition_shingle_sets(
            scratch, docs, n, threshold, num_fragments
        )
        postings = _build_postings(scratch, segments, threshold)
        hub_pairs = scratch.store(_hub_candidate_pairs(postings, threshold))
        hub_edges = scratch.store(_verified(hub_pairs, segments, threshold)).select(
            "set_id", "other_id"
        )
        cross_pairs = _cross_component_pairs(
            scratch, postings, connected_components(hub_edges), threshold
        )
        cross_edges = scratch.store(_verified(cross_pairs, segments, threshold))
        roots = connected_components(
            hub_edges.union(cross_edges.select("set_id", "other_id"))
        )

        singletons = members.filter(F.col("set_id").isNull()).withColumn(
            "smallest", F.col("doc_id")
        )
        members = scratch.store(
            _with_group(members.filter(F.col("set_id").isNotNull()), roots)
        )
        min_doc_ids = scratch.store(
            members.groupBy("group").agg(F.min("doc_id").alias("smallest"))
        )
        grouped = (
            salted_join(members, min_doc_ids, ["group"], KEY)
            .drop("group")
            .unionByName(singletons)
        )
        return scratch.result(
            grouped.select(
                *KEY,
                F.col("size").alias("n_shingles"),
                F.col("smallest").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    similarity: float = SIMILARITY_THRESHOLD,
    num_fragments: int = NUM_FRAGMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Find all matches defined by `near_duplicate_groups`, without expanding duplicates into pairs.

    Returns the edges between representatives (`doc_id` <= `other_doc_id`, `n_shared`, `jaccard`)
    and each row's `representative`, the smallest `doc_id` with the same n-gram set.
    """
    threshold = JaccardThreshold(similarity)
    with ScratchTables(SMALL_ARROW_BATCH_CONF) as scratch:
        members, segments = _partition_shingle_sets(
            scratch, docs, n, threshold, num_fragments
        )
        postings = _build_postings(scratch, segments, threshold).withColumn(
            "group", F.col("set_id")
        )
        pairs = scratch.store(candidate_pairs(postings, postings, "rank", threshold))
        edges = scratch.store(_verified(pairs, segments, threshold))

        representatives = scratch.store(
            members.groupBy("set_id").agg(F.min("doc_id").alias("leader"))
        )
        edges = edges.join(representatives, "set_id").join(
            representatives.toDF("other_id", "other"), "other_id"
        )
        edges = edges.select(
            F.least("leader", "other").alias("doc_id"),
            F.greatest("leader", "other").alias("other_doc_id"),
            "n_shared",
            "jaccard",
        )
        membership = salted_join(
            members, representatives, ["set_id"], KEY, "left"
        ).select("doc_id", F.coalesce("leader", "doc_id").alias("representative"))
        return scratch.result(edges), scratch.result(membership)


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_SIZE, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`.

    Rows with the same id and text, including nulls, are deduplicated. Distinct texts that share a
    group's smallest id are all kept.
    """
    groups = near_duplicate_groups(docs, n, similarity)
    if not groups.groupBy(*KEY).count().filter(F.col("count") > 1).isEmpty():
        docs = deduplicate_by_key(docs)
    duplicates = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        *KEY, "component_id"
    )
    return join_as_struct(docs, duplicates.distinct(), "left_anti")[0]


def _partition_shingle_sets(
    scratch: ScratchTables,
    docs: DataFrame,
    n: int,
    threshold: JaccardThreshold,
    num_fragments: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `size` and `set_id` (null if it cannot match), and each set's segments."""
    if n < 1 or num_fragments < 1:
        raise ValueError(
            "n-grams need at least one word, and the order at least one fragment"
        )
    texts = select_keyed_texts(docs)
    unshared_counts = scratch.store(_count_unshared_ngrams(texts, n, threshold))
    profiles = scratch.store(_build_set_profiles(texts, unshared_counts, n, threshold))
    candidates = profiles.filter(F.col("digest").isNotNull())
    distinct_sets = scratch.store(
        candidates.groupBy("digest", "size")
        .agg(F.first("grams").alias("grams"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    members = salted_join(
        candidates, distinct_sets.select("digest", "set_id"), ["digest"], KEY
    ).unionByName(profiles.filter(F.col("digest").isNull()), allowMissingColumns=True)
    members = scratch.store(members.select(*KEY, "size", "set_id"))
    scratch.keep_only(members, distinct_sets)
    segments = _build_segments(scratch, distinct_sets, threshold, num_fragments)
    scratch.keep_only(members, segments)
    return members, segments


def _count_unshared_ngrams(
    texts: DataFrame, n: int, threshold: JaccardThreshold
) -> DataFrame:
    """Count each document's n-grams in the sampled hash range that occur in no other row."""
    sample_fraction = (1 - threshold.similarity) / _UNIQUE_SHARE_TO_DETECT
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ngram_sets = ngram_hash_sets(batch["text"], n)
            ngrams = np.concatenate(ngram_sets)
            sampled = np.flatnonzero(ngrams <= max_hash)
            row_indices = np.repeat(
                np.arange(len(ngram_sets)), list(map(len, ngram_sets))
            )[sampled]
            yield batch.select(KEY).take(row_indices).append_column(
                "gram", pa.array(ngrams[sampled])
            )

    return (
        texts.mapInArrow(sample_ngrams, "doc_id bigint, variant bigint, gram bigint")
        .groupBy("gram")
        .agg(F.count("*").alias("holders"), *(F.min(name).alias(name) for name in KEY))
        .filter(F.col("holders") == 1)
        .groupBy(*KEY)
        .agg(F.count("*").alias("own"))
    )


def _build_set_profiles(
    texts: DataFrame, unshared_counts: DataFrame, n: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each row's n-gram set `size`, plus `digest` and `grams` for rows that may match."""

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ngram_sets = ngram_hash_sets(batch["text"], n)
            digests = [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets]
            with_digests = batch.drop_columns("text").append_column(
                "digest", pa.array(digests)
            )
            yield with_digests.append_column(
                "grams", pa.array(ngram_sets, pa.list_(pa.int64()))
            )

    texts, struct_col = join_as_struct(texts, unshared_counts)
    profiles = texts.select(*KEY, "text", f"{struct_col}.own").mapInArrow(
        compute_profiles,
        "doc_id bigint, variant bigint, own bigint, digest binary, grams array<bigint>",
    )
    size = F.size("grams").cast("bigint")
    can_meet_threshold = size - F.coalesce("own", F.lit(0)) >= threshold.least_overlap(
        size
    )
    is_candidate = F.col("doc_id").isNotNull() & (size > 0) & can_meet_threshold
    candidate_cols = [
        F.when(is_candidate, F.col(name)).alias(name) for name in ("digest", "grams")
    ]
    return profiles.select(*KEY, size.alias("size"), *candidate_cols)


def _build_segments(
    scratch: ScratchTables,
    ngram_sets: DataFrame,
    threshold: JaccardThreshold,
    num_fragments: int,
) -> DataFrame:
    """Build one row per set and `fragment`, with the sorted `ranks` and the suffix length `rest`.

    `rest` counts the ranks in this and all later fragments. N-grams that occur in only one set
    count towards its `size` but cannot overlap, so they are dropped. Sets left with too few n-grams
    to reach the threshold are dropped too.
    """
    ngrams = ngram_sets.select("set_id", "size", F.explode("grams").alias("gram"))
    frequency_classes = scratch.store(
        ngrams.groupBy("gram")
        .count()
        .filter(F.col("count") > 1)
        .select("gram", F.floor(F.log2("count")).alias("class"))
    )
    hash_prefix = F.shiftrightunsigned("gram", 64 - _HASH_BITS)
    ranked = salted_join(ngrams, frequency_classes, ["gram"], ["set_id"]).select(
        "set_id", "size", (F.shiftleft("class", _HASH_BITS) + hash_prefix).alias("rank")
    )
    set_window = Window.partitionBy("set_id")
    suffix_window = set_window.orderBy(F.desc("fragment"))
    return scratch.store(
        ranked.repartition("set_id")
        .groupBy(
            "set_id",
            "size",
            _fragment_index(_compute_pivots(frequency_classes, num_fragments)).alias(
                "fragment"
            ),
        )
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .withColumn("rest", F.sum(F.size("ranks")).over(suffix_window))
        .withColumn("shared", F.max("rest").over(set_window))
        .filter(F.col("shared") >= threshold.least_overlap(F.col("size")))
        .drop("shared")
    )


def _compute_pivots(frequency_classes: DataFrame, num_fragments: int) -> list[int]:
    """Compute the boundary ranks that give each fragment about the same number of occurrences.

    Hashes are uniform within a frequency class, so only the class sizes (at most 63) are collected.
    """
    class_counts = frequency_classes.groupBy("class").count().collect()
    weights = np.zeros(63)
    for frequency_class, num_ngrams in class_counts:
        weights[frequency_class] = num_ngrams * 2.0**frequency_class
    cum_weights = np.append(0, np.cumsum(weights))
    quantiles = np.interp(
        np.arange(1, num_fragments) * cum_weights[-1] / num_fragments,
        cum_weights,
        np.arange(64),
    )
    return [int(quantile * 2**_HASH_BITS) for quantile in quantiles]


def _fragment_index(pivots: list[int]) -> Column:
    return sum(((F.col("rank") >= pivot).cast("int") for pivot in pivots), F.lit(0))


def _build_postings(
    scratch: ScratchTables, segments: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Build an inverted index on each set's prefix, where its first overlap with a match must lie.

    A posting list's `hub` is the set with the smallest fraction of its n-grams before that rank.
    """
    prefix_length = F.col("rest") - threshold.least_overlap(F.col("size")) + 1
    postings = (
        segments.filter(prefix_length > 0)
        .select(
            "*",
            F.posexplode(F.slice("ranks", 1, prefix_length.cast("int"))).alias(
                "at", "rank"
            ),
        )
        .select("rank", "set_id", "size", (F.col("rest") - F.col("at")).alias("rest"))
    )
    centrality = (F.col("rest") / F.col("size")).alias("centrality")
    posting_stats = scratch.store(
        postings.groupBy("rank")
        .agg(
            F.count("*").alias("sets"),
            F.max(F.struct(centrality, "set_id", "size", "rest")).alias("hub"),
        )
        .filter(F.col("sets") > 1)
        .select("rank", "hub", block_count(F.col("sets")))
    )
    return scratch.store(salted_join(postings, posting_stats, ["rank"], ["set_id"]))


def _hub_candidate_pairs(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    may_match = threshold.is_met(
        F.least("rest", "hub.rest"), F.col("size"), F.col("hub.size")
    )
    return (
        postings.filter(may_match & (F.col("set_id") != F.col("hub.set_id")))
        .select("set_id", F.col("hub.set_id").alias("other_id"))
        .distinct()
    )


def _cross_component_pairs(
    scratch: ScratchTables,
    postings: DataFrame,
    roots: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return the candidate pairs of non-hub sets that are not yet connected in `roots`.

    Each posting list is probed only by the sets outside its largest component.
    """
    postings = postings.filter(F.col("set_id") != F.col("hub.set_id")).drop("hub")
    postings = scratch.store(_with_group(postings, roots))
    multi_component_ranks = scratch.store(
        postings.groupBy("rank", "group")
        .count()
        .groupBy("rank")
        .agg(F.count("*").alias("groups"), F.max_by("group", "count").alias("largest"))
        .filter(F.col("groups") > 1)
    )
    candidate_postings = salted_join(
        postings, multi_component_ranks, ["rank"], ["set_id"]
    )
    probes = candidate_postings.filter(F.col("group") != F.col("largest"))
    return scratch.store(candidate_pairs(probes, postings, "rank", threshold))


def _verified(
    pairs: DataFrame, segments: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Filter the materialized `pairs` to those whose summed fragment overlaps meet the threshold.

    A cluster's hub appears in one pair per member, so both joins are salted to handle the skew.
    """
    segments = segments.select("set_id", "fragment", "size", "ranks")
    other_segments = segments.toDF(
        "other_id", "other_fragment", "other_size", "other_ranks"
    )
    pair_segments = salted_join(pairs, segments, ["set_id"], ["other_id"])
    overlap = F.col("n_shared")
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        salted_join(
            pair_segments, other_segments, ["other_id"], ["set_id"], keys_from=pairs
        )
        .filter(F.col("fragment") == F.col("other_fragment"))
        .groupBy("set_id", "other_id", "size", "other_size")
        .agg(F.sum(F.size(F.array_intersect("ranks", "other_ranks"))).alias("n_shared"))
        .filter(threshold.is_met(overlap, size, other_size))
        .withColumn("jaccard", overlap / (size + other_size - overlap))
        .select("set_id", "other_id", "n_shared", "jaccard")
    )


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `group` column with the component root of each row's set, defaulting to `set_id`."""
    roots = roots.withColumnRenamed("node", "set_id")
    rows = salted_join(rows, roots, ["set_id"], rows.columns, "left")
    return rows.withColumn("group", F.coalesce("root", "set_id")).drop("root")
