"""Check each node's move in one community detection pass against the modularity formula."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sessionflow import runtime
from sessionflow.graph import communities
from tests.support import make_df, collect_sorted_rows
from tests.test_graph import EDGE_SCHEMA


@pytest.mark.parametrize("bands", [1, 3])
def test_proposes_best_moves_with_bounded_rows_per_node(spark, bands):
    rng = random.Random(3)
    pairs = [
        (*endpoints, rng.choice([1.0, 2.0])) for endpoints in combinations(range(20), 2)
    ]
    # Node 31 has two candidate communities with equal gain, and node 40 has only a self-loop.
    pairs = [*rng.sample(pairs, 120), (30, 31, 1.0), (31, 32, 1.0), (40, 40, 2.0)]
    edges = [
        (*endpoints, weight) for a, b, weight in pairs for endpoints in ((a, b), (b, a))
    ]
    community_by_node = {node: node % 6 if node < 20 else node for node, _, _ in edges}
    degree, volume = Counter(), Counter()
    weight_to_community = {
        node: Counter({current: 0.0}) for node, current in community_by_node.items()
    }
    for a, b, weight in edges:
        degree[a] += weight
        volume[community_by_node[a]] += weight
        weight_to_community[a][community_by_node[b]] += weight * (a != b)

    def find_best_move(node):
        current, scores = community_by_node[node], {}
        for candidate, edge_weight in weight_to_community[node].items():
            volume_without_node = volume[candidate] - degree[node] * (
                candidate == current
            )
            scores[candidate] = (
                edge_weight - degree[node] * volume_without_node / degree.total()
            )
        best = max(
            scores,
            key=lambda candidate: (scores[candidate], candidate == current, candidate),
        )
        return node, degree[node], current, best, scores[best] - scores[current]

    expected = sorted(map(find_best_move, community_by_node))
    nodes = make_df(
        spark, [row[:3] for row in expected], "node long, degree double, community long"
    )
    edge_blocks = communities._build_edge_blocks(
        make_df(spark, edges, EDGE_SCHEMA), nodes, bands
    )
    runtime.ship_package(spark)
    assert edge_blocks.count() <= bands * len(community_by_node)
    assert (
        collect_sorted_rows(
            communities._propose_moves(edge_blocks, bands, nodes, degree.total())
        )
        == expected
    )
