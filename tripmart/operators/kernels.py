"""NumPy kernels that the graph operators run inside tasks, each on a bounded set of edges.

Nodes are array indices; `source` and `target` hold the endpoints of each edge.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREACHABLE = np.iinfo(np.int64).max


def chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables, flushing at `chunk_size` rows or at the end of input."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_component_roots(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    root = np.arange(num_nodes)
    while (root[source] != root[target]).any():
        src_root, dst_root = root[source], root[target]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def shortest_distances(
    start: int, num_nodes: int, source: np.ndarray, target: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum total cost from `start` to each node, using Bellman-Ford.

    Each iteration relaxes only the outgoing edges of nodes whose distance just improved.
    """
    distance = np.full(num_nodes, UNREACHABLE)
    distance[start] = 0
    improved = distance == 0
    while improved.any():
        active = improved[source]
        previous = distance.copy()
        np.minimum.at(distance, target[active], previous[source[active]] + cost[active])
        improved = distance < previous
    return distance
