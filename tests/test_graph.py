import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from sessionflow import runtime
from sessionflow.graph import communities, linear
from sessionflow.graph.communities import modularity_communities
from sessionflow.graph.components import connected_components
from tests.support import get_final_plan, make_df, collect_sorted_rows

EDGE_SCHEMA = "source bigint, target bigint, weight double"


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def solve(spark, base, edges):
    base = make_df(spark, enumerate(base), "node bigint, base double")
    solution = linear.solve_fixed_point(
        base, make_df(spark, edges, EDGE_SCHEMA), tolerance=1e-11
    )
    return np.array([value for _, value in collect_sorted_rows(solution)])


def test_connected_components_handles_chain_star_cycle_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(999, leaf) for leaf in range(400, 450)]
    edges = [
        *pairwise(chain),
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (700, 700),
    ]
    actual = connected_components(
        make_df(spark, [*edges, (800, None)], "a bigint, b bigint")
    )
    expected = {
        node: label
        for node, label in reference_connected_components(edges).items()
        if node != label
    }
    assert dict(collect_sorted_rows(actual)) == expected


def test_fixed_point_matches_direct_solution(spark):
    rng, size = np.random.default_rng(2), 60
    matrix = rng.random((size, size)) * (rng.random((size, size)) < 0.08)
    matrix *= 0.9 / np.maximum(matrix.sum(axis=1, keepdims=True), 1e-9)
    # These two nodes have incoming edges only from each other, so they must stay exactly 0.
    matrix[:2] = 0
    matrix[0, 1] = matrix[1, 0] = 0.5
    base = np.r_[0, 0, rng.random(size - 2)]
    edges = [(j, i, matrix[i, j]) for i, j in zip(*matrix.nonzero(), strict=True)]
    actual = solve(spark, base, edges)
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(size) - matrix, base), abs=1e-9
    )
    assert actual[:2].tolist() == [0, 0]


def test_chain_converges_in_far_fewer_iterations_than_nodes(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_CYCLES", 10)
    actual = solve(spark, [1.0] + [0.0] * 499, [(n, n + 1, 1.0) for n in range(499)])
    assert actual == pytest.approx(np.ones(500))


def test_solver_iterations_use_one_task_per_core_and_avoid_sort_merge_join(
    spark, monkeypatch
):
    original_save = runtime.Scratch.save
    plans = []
    cores = spark.sparkContext.defaultParallelism

    def capture_plan_and_save(scratch, df):
        if "r1" in df.columns:
            plans.append(get_final_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(runtime.Scratch, "save", capture_plan_and_save)
    spark_conf = {
        "spark.sql.shuffle.partitions": 9 * cores,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with runtime.settings(spark, spark_conf):
        assert solve(spark, [1.0, 1.0], [(0, 1, 0.5), (1, 0, 0.5)]) == pytest.approx(
            [2, 2]
        )
        assert runtime.get_shuffle_partitions(spark) == 9 * cores
    assert set(re.findall(r"hashpartitioning\(\S+, (\d+)\)", plans[0])) == {str(cores)}
    assert "SortMergeJoin" not in plans[0]


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_CYCLES", 1)
    with pytest.raises(linear.NotConverged):
        solve(spark, [1.0, 1.0], [(0, 1, 1.0), (1, 0, 1.0)])


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30) for clique in cliques] + [(60, 61)]
    symmetric_edges = [
        (*endpoints, 1.0) for a, b in edges for endpoints in ((a, b), (b, a))
    ]
    actual = dict(
        collect_sorted_rows(
            modularity_communities(make_df(spark, symmetric_edges, EDGE_SCHEMA))
        )
    )
    assert actual == {node: node // 6 * 6 for node in (*range(30), 60, 61)}


def test_fully_connected_hub_does_not_collapse_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 180, 6)]
    edges = [(*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(999, node, 4.0) for node in range(180)]
    symmetric_edges = [
        (*endpoints, weight) for a, b, weight in edges for endpoints in ((a, b), (b, a))
    ]
    actual = dict(
        collect_sorted_rows(
            modularity_communities(make_df(spark, symmetric_edges, EDGE_SCHEMA))
        )
    )
    assert all(len({actual[node] for node in clique}) == 1 for clique in cliques)
    assert len(set(actual.values())) > len(cliques) / 2


def test_community_detection_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(communities, "MAX_PASSES_PER_LEVEL", 1)
    with pytest.raises(linear.NotConverged):
        modularity_communities(make_df(spark, [(1, 2, 1.0), (2, 1, 1.0)], EDGE_SCHEMA))
