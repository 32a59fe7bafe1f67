"""All-pairs shortest paths, by total cost and by hop count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.kernels import UNREACHABLE, shortest_distances
from tripmart.operators.lookup import lookup_join
from tripmart.session import shuffle_partitions
from tripmart.storage.scratch import ScratchTables, materialize_with_metrics

# At 24 bytes per edge, this caps the broadcast graph at 48 MB.
MAX_BROADCAST_LINKS = 2_000_000


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost` and `hops` for each reachable (`source`, `target`) pair.

    `edges` has one row of `source`, `target` and a positive integer `cost` per directed pair.
    Cost and hops are minimised independently. A graph within `MAX_BROADCAST_LINKS` is broadcast
    and its source nodes are partitioned across tasks; a larger one uses iterative joins.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("source", "target", F.col("cost").cast("bigint")),
        count=F.count("*"),
    )
    if metrics["count"] <= MAX_BROADCAST_LINKS:
        return _search_per_source(edges)
    return _search_by_joins(edges)


def _search_per_source(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    sources, targets, costs = (column.to_numpy() for column in edges.toArrow().columns)
    node_ids, endpoints = np.unique([sources, targets], return_inverse=True)
    broadcast_graph = spark.sparkContext.broadcast(
        (node_ids, *endpoints.reshape(2, -1), costs)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, source, target, cost = broadcast_graph.value
        for batch in batches:
            for start in batch["id"].to_numpy():
                min_costs = shortest_distances(start, len(ids), source, target, cost)
                hops = shortest_distances(
                    start, len(ids), source, target, np.ones_like(cost)
                )
                is_reachable = (hops > 0) & (hops < UNREACHABLE)
                yield pa.record_batch(
                    {
                        "source": np.full(is_reachable.sum(), ids[start]),
                        "target": ids[is_reachable],
                        "cost": min_costs[is_reachable],
                        "hops": hops[is_reachable].astype(np.int32),
                    }
                )

    start_nodes = spark.range(len(node_ids), numPartitions=shuffle_partitions(spark))
    return start_nodes.mapInArrow(
        search_partition, "source bigint, target bigint, cost bigint, hops int"
    )


def _search_by_joins(edges: DataFrame) -> DataFrame:
    """Extend the paths that improved in the last iteration by one edge, until convergence."""
    next_edges = edges.toDF("target", "next", "step")
    paths = edges.withColumns({"hops": F.lit(1), "improved": F.lit(True)})
    improved = True
    with ScratchTables() as scratch:
        while improved:
            paths, metrics = scratch.store_measured(
                _extend_paths(paths, next_edges), better=F.count_if("improved")
            )
            scratch.keep_only(paths)
            improved = metrics["better"] > 0
        return scratch.result(paths.drop("improved"))


def _extend_paths(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
    frontier = paths.filter("improved").drop("improved")
    extended = lookup_join(frontier, next_edges, "target", "inner").select(
        "source",
        F.col("next").alias("target"),
        (F.col("cost") + F.col("step")).alias("cost"),
        (F.col("hops") + 1).alias("hops"),
    )
    existing = paths.drop("improved").withColumn("known", F.col("cost") + F.col("hops"))
    return (
        existing.unionByName(
            extended.filter("source != target"), allowMissingColumns=True
        )
        .groupBy("source", "target")
        .agg(*[F.min(name).alias(name) for name in ("cost", "hops", "known")])
        .withColumn(
            "improved", ~F.col("known").eqNullSafe(F.col("cost") + F.col("hops"))
        )
        .drop("known")
    )
