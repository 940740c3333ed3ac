"""Test graph operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, expr

from rinkstats.operators.communities import detect_communities
from rinkstats.operators.graph import connected_components, hop_distances, page_rank
from rinkstats.operators.network import PartitionedGraph
from tests.brute_force import compute_hop_distances
from tests.comparing import assert_rows_equal
from tests.landing import create_df


@pytest.fixture(params=[100_000, 0], ids=["broadcast", "shuffled"])
def broadcast_limit(request, monkeypatch) -> int:
    monkeypatch.setattr("rinkstats.operators.joins.MAX_BROADCAST_ROWS", request.param)
    return request.param


@pytest.mark.parametrize("min_links_per_task", [10_000, 5], ids=["whole", "sharded"])
def test_graph_values_are_independent_of_partitioning(
    spark, min_links_per_task, broadcast_limit
):
    rng = random.Random(3)
    pairs = {(0, n) for n in range(1, 60)} | {(n, 0) for n in range(1, 50)}
    pairs |= {(rng.randrange(70), rng.randrange(70)) for _ in range(100)}
    edges = [(node, neighbour, rng.random()) for node, neighbour in sorted(pairs)]

    expected = {node: node + 1.0 for pair in pairs for node in pair}
    edges_df = create_df(spark, edges, "node long, neighbour long, w double")
    with PartitionedGraph(edges_df, min_links_per_task, broadcast_limit) as graph:
        assert bool(graph.hubs) == (min_links_per_task == 5)
        values_df = graph.start(col("node") + 1.0)
        for _ in range(7):
            values_df = graph.step(
                values_df, expr("max(own) + coalesce(sum(w / (own + theirs)), 0)")
            )
            expected = {
                node: value
                + sum(
                    w / (value + expected[dst]) for src, dst, w in edges if src == node
                )
                for node, value in expected.items()
            }
        assert_rows_equal(values_df, expected.items())


def test_page_rank_with_dangling_nodes(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (3, 1, 2), (3, 4, 5), (5, 6, 1)]
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(range(1, 7), 1 / 6)
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = Counter()
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.2 / 6 + 0.8 * (contributions[node] + dangling_mass / 6)
            for node in scores
        }
    ranks_df = page_rank(
        create_df(spark, edges, "source long, target long, weight long"), 6, 0.8
    )
    assert_rows_equal(ranks_df, scores.items())


def create_groups_df(spark, groups):
    return create_df(
        spark, [(list(members),) for members in groups], "members array<long>"
    )


def test_connected_components_with_long_chain_star_and_isolated_node(
    spark, broadcast_limit
):
    chain = [*range(700), *random.Random(1).sample(range(700, 1500), 800)]
    star = [(2000, n) for n in range(1990, 2400)]
    groups = [*pairwise(chain), *star, (-9,), (-2, -1), (-1, -2), (-5, -3, -4, -1)]
    expected = {}
    for node in sorted({node for members in groups for node in members}):
        if node not in expected:
            members = compute_hop_distances(node, groups)
            expected |= {member: (member, node, len(members)) for member in members}
    assert_rows_equal(
        connected_components(create_groups_df(spark, groups)), expected.values()
    )


def test_hop_distances_have_no_depth_limit(spark, broadcast_limit):
    groups = [*pairwise(range(16)), (3, 6, 40), (3, 6, 40), (50, 51), (60,)]
    distances = compute_hop_distances(1, groups)
    expected = {(node, distances.get(node)) for members in groups for node in members}
    assert_rows_equal(hop_distances(create_groups_df(spark, groups), 1), expected)


def collect_communities(spark, edges, max_size):
    edges_df = create_df(spark, edges, "network string, a long, b long, weight long")
    return {
        (row.network, row.node): tuple(row.members)
        for row in detect_communities(edges_df, max_size).collect()
    }


def test_detects_known_communities_in_each_network(spark, broadcast_limit):
    communities = {
        "x": [(0, 1, 2), (3, 4, 5), (6, 7, 8, 9)],
        "y": [(0, 2, 4, 6, 8), (1, 3, 5, 7, 9)],
    }
    expected = {
        (name, node): members
        for name in communities
        for members in communities[name]
        for node in members
    }
    edges = [
        (name, a, b, 20 if b in expected[name, a] else 1)
        for name in communities
        for a, b in combinations(range(10), 2)
    ]
    assert collect_communities(spark, edges, 5) == expected


def test_no_merge_within_max_size_improves_modularity(spark):
    rng = random.Random(5)
    pairs = [
        pair
        for pair in combinations(range(40), 2)
        if pair[0] == 0 or rng.random() < 0.1
    ]
    weights = {pair: rng.randint(1, 4) for pair in pairs}
    communities = collect_communities(
        spark, [("x", *pair, weight) for pair, weight in weights.items()], 4
    )

    assert sorted(
        node for members in set(communities.values()) for node in members
    ) == list(range(40))
    assert max(map(len, communities.values())) == 4
    degree, pair_weights = Counter(), Counter()
    for (a, b), weight in weights.items():
        degree.update({communities["x", a]: weight})
        degree.update({communities["x", b]: weight})
        pair_weights[frozenset([communities["x", a], communities["x", b]])] += weight
    for left, right in combinations(degree, 2):
        gain = (
            pair_weights[frozenset([left, right])] * degree.total()
            - degree[left] * degree[right]
        )
        assert gain <= 0 or len(left) + len(right) > 4
