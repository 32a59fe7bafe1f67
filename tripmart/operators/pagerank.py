"""Weighted PageRank using iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup_join
from tripmart.operators.skew import HotKeys, explode_salts, detect_hot_keys, assign_salt
from tripmart.storage.scratch import ScratchTables

CHECKPOINT_INTERVAL = 12


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the `score` of each `node` from one (`source`, `target`, `weight`) edge per pair.

    In each iteration a node receives `1 - damping`, plus `damping` times the weighted scores of
    its in-neighbours. Normalising the scores to sum to 1 gives PageRank in which dangling nodes
    distribute their score uniformly (Del Corso et al., "Fast PageRank Computation via a Sparse
    Linear System", 2005).

    Each iteration multiplies the error by at most `damping`, so the change since the last
    checkpoint bounds the remaining error. Iteration stops once that bound, relative to the total
    score, is within `tolerance`. `edges` should be a materialized table.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    decay = damping**CHECKPOINT_INTERVAL
    with ScratchTables() as scratch:
        # Zero-weight self-loops keep nodes with no incoming edges in the result.
        transitions = scratch.store(
            transitions.union(nodes.select("node", "node", F.lit(0.0)))
        )
        hot_keys = detect_hot_keys(transitions, ["source"])
        scores = nodes.select("node", F.lit(1.0).alias("score"))
        while True:
            scores = scores.withColumn("before", F.col("score"))
            for _ in range(CHECKPOINT_INTERVAL):
                scores = _propagate_scores(scores, transitions, hot_keys, damping)
            delta = F.sum(F.abs(F.col("score") - F.col("before")))
            scores, metrics = scratch.store_measured(
                scores, total=F.sum("score"), change=delta
            )
            scratch.keep_only(transitions, scores)

            total, error = metrics["total"] or 1, (metrics["change"] or 0) * decay / (
                1 - decay
            )
            if error <= tolerance * total:
                return scratch.result(
                    scores.select("node", (F.col("score") / total).alias("score"))
                )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, hot_keys: HotKeys, damping: float
) -> DataFrame:
    """Run one PageRank iteration, salting the join for the source nodes in `hot_keys`."""
    scores = scores.withColumnRenamed("node", "source")
    join_keys = ["source"]
    if hot_keys:
        transitions = transitions.withColumn(
            "salt", assign_salt(join_keys, hot_keys, ["target"])
        )
        scores = scores.withColumn("salt", explode_salts(join_keys, hot_keys))
        join_keys = [*join_keys, "salt"]
    return (
        transitions.join(scores, join_keys)
        .groupBy(F.col("target").alias("node"))
        .agg(
            (F.sum(F.col("share") * F.col("score")) + (1 - damping)).alias("score"),
            F.max(F.when(F.col("source") == F.col("target"), F.col("before"))).alias(
                "before"
            ),
        )
    )
