"""Compare each execution strategy of the graph jobs with a brute-force reference."""

import math
import random
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.rows import make_df, values
from tripmart.analytics import network
from tripmart.operators import components, pagerank, paths
from tripmart.session import changed_settings

AIRPORTS = [-5, *range(1, 12), 2**63 - 1]
# (source, target, price) edges: a chain with an expensive shortcut and a back edge, a sink node,
# a disconnected two-node component, and invalid bookings that must be excluded.
FARES = [
    *[(n, n + 1, 10 * n) for n in range(1, 6)],
    *[(1, 2, 7), (1, 2, 900), (1, 6, 2**31 - 1), (6, 3, 2**31 - 1), (6, 7, 2**31 - 1)],
    *[(-5, 2**63 - 1, 1), (2**63 - 1, -5, 3)],
    *[(1, 1, 5), (1, 99, 5), (None, 2, 5), (8, 9, 0), (9, 8, -4), (8, 10, None)],
]
ROUTES = [fare for fare in FARES if fare[0] != fare[1] and {*fare[:2]} <= {*AIRPORTS}]


@pytest.fixture
def tables(spark):
    flights = [
        dict(zip(("airport_src", "airport_dst", "price"), fare)) for fare in FARES
    ]
    airports = [{"airport_id": airport} for airport in AIRPORTS]
    return make_df(spark, "flight_bookings", flights), make_df(
        spark, "airports", airports
    )


def exact_page_rank(weights, damping):
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(weights)
    )
    restart = np.full(len(weights), (1 - damping) / len(weights))
    return np.linalg.solve(
        np.eye(len(weights)) - damping * transitions.T, restart
    ).tolist()


def floyd_warshall(cost_fn):
    costs = {}
    for source, target, price in ROUTES:
        if price and price > 0:
            costs[source, target] = min(
                costs.get((source, target), math.inf), cost_fn(price)
            )
    for via, source, target in product(AIRPORTS, repeat=3):
        if source != target and (source, via) in costs and (via, target) in costs:
            candidate_cost = costs[source, via] + costs[via, target]
            costs[source, target] = min(
                costs.get((source, target), math.inf), candidate_cost
            )
    return costs


def test_hub_scores_match_exact_page_rank(tables):
    weights = np.zeros((len(AIRPORTS), len(AIRPORTS)), int)
    for source, target, _ in ROUTES:
        weights[AIRPORTS.index(source), AIRPORTS.index(target)] += 1
    expected = zip(
        AIRPORTS, weights.sum(axis=1).tolist(), exact_page_rank(weights, 0.85)
    )
    assert_same_rows(network.hub_rank(*tables).collect(), list(expected))


def test_page_rank_converges_with_multiple_partitions_and_salted_hub(
    spark, as_if_large
):
    weights = np.random.default_rng(0).integers(0, 3, (8, 8)) * (
        1 - np.eye(8, dtype=int)
    )
    edges = [
        (*map(int, pair), int(weights[tuple(pair)])) for pair in np.argwhere(weights)
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scores_df = pagerank.page_rank(
            spark.range(8).toDF("node"),
            spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
        )
    expected = exact_page_rank(weights, 0.85)
    assert [score for _, score in values(scores_df)] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("broadcast_links", [paths.MAX_BROADCAST_LINKS, 0])
def test_cheapest_paths_match_floyd_warshall(tables, monkeypatch, broadcast_links):
    monkeypatch.setattr(paths, "MAX_BROADCAST_LINKS", broadcast_links)
    min_fares = floyd_warshall(lambda price: price)
    min_hops = floyd_warshall(lambda _: 1)
    expected = sorted((*pair, fare, min_hops[pair]) for pair, fare in min_fares.items())
    assert values(network.cheapest_paths(*tables)) == expected


def test_finds_connected_components_spanning_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 20)
    rng = random.Random(0)
    nodes = rng.sample(range(-100, 100), 120)
    chain, star = nodes[:70], nodes[70:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        (chain[1], chain[0]),
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "one bigint, other bigint"
    )
    expected = [
        (node, min(group)) for group in (chain, star) for node in sorted(group)[1:]
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert values(components.connected_components(edges_df)) == sorted(expected)
