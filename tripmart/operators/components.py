"""Connected components for grouping records by shared attributes, without a pairwise self-join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.kernels import chunk_batches, find_component_roots
from tripmart.operators.lookup import lookup_join
from tripmart.storage.scratch import ScratchTables, materialize

# Number of edges a task holds in memory at a time, at 16 bytes each.
LINKS_PER_CHUNK = 1_000_000


def build_edges_by_attribute(node_attributes: DataFrame) -> DataFrame:
    """Build an edge from each `node` to the smallest node with the same `trait`.

    A value shared by n nodes produces n - 1 edges instead of all pairs, with the same
    connectivity.
    """
    shared_attributes = materialize(
        node_attributes.groupBy("trait")
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter(F.col("parent") < F.col("last"))
        .drop("last")
    )
    edges = lookup_join(node_attributes, shared_attributes, "trait", "inner").select(
        "node", "parent"
    )
    return edges.filter(F.col("node") != F.col("parent"))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root` (the smallest node in the component) and `group_size` for each `node`."""
    roots = connected_components(edges)
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    members = lookup_join(roots, sizes, "root", "inner")
    components = members.unionByName(sizes.withColumn("node", F.col("root")))
    return nodes.join(components, "node", "left").withColumns(
        {
            "root": F.coalesce("root", "node"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, its component's smallest id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the length of the
    longest path. Between iterations, each task resolves the components of its own edges locally.
    """
    with ScratchTables() as scratch:
        edges = scratch.store(_resolve_local_components(edges))
        while not _has_converged(edges):
            # Fill partitions to the chunk size: more edges per task resolve more nodes locally.
            num_partitions = math.ceil(edges.count() / LINKS_PER_CHUNK)
            contracted = _small_star(scratch.store(_large_star(edges)))
            edges = scratch.store(
                _resolve_local_components(contracted.coalesce(num_partitions))
            )
            scratch.keep_only(edges)
        return scratch.result(edges.withColumnRenamed("parent", "root"))


def _resolve_local_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its smallest reachable `parent` within each chunk of edges."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, LINKS_PER_CHUNK):
            ids, endpoints = np.unique(
                [col.to_numpy() for col in chunk.columns], return_inverse=True
            )
            parents = ids[find_component_roots(len(ids), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"node": ids[ids != parents], "parent": parents[ids != parents]}
            )

    return edges.mapInArrow(resolve_partition, "node bigint, parent bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    is_min_parent = F.col("parent") == F.col("smallest")
    return (
        lookup_join(edges, _min_parents(edges), "node")
        .select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.col("smallest").alias("parent"),
        )
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("node", "parent")).alias("side", "id"))
        .groupBy("id")
        .agg(F.min("side").alias("side"), F.count("*").alias("links"))
        .filter((F.col("side") == 0) & (F.col("links") > 1))
        .isEmpty()
    )
