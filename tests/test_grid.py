"""Test that grid partitioning limits the tasks per node in edge joins and aggregations."""

import math
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sessionflow import runtime
from sessionflow.graph import embedding, grid
from tests.support import get_final_plan, make_df, collect_sorted_rows
from tests.test_graph import EDGE_SCHEMA

NUM_NODES = 30
CLIQUE = [(a, b, 1.0) for a, b in permutations(range(NUM_NODES), 2)]


@pytest.mark.parametrize("nodes_per_task", [1, NUM_NODES])
def test_grid_join_shuffles_edges_once_for_both_endpoints(
    spark, monkeypatch, nodes_per_task
):
    monkeypatch.setattr(grid, "NODES_PER_TASK", nodes_per_task)
    squares = spark.range(1, NUM_NODES).selectExpr("id", "id * id")
    joined_df = grid.Grid(spark, NUM_NODES).join(
        make_df(spark, CLIQUE, EDGE_SCHEMA),
        source=squares.toDF("source", "own"),
        target=squares.toDF("target", "other"),
    )
    assert get_final_plan(joined_df).count("Exchange") == 3
    assert collect_sorted_rows(
        joined_df.select("source", "target", "own", "other")
    ) == [(a, b, a * a, b * b) for a, b, _ in CLIQUE if a and b]


def test_aggregation_tasks_per_node_do_not_grow_with_partition_count(
    spark, monkeypatch
):
    original_sum_neighbours = embedding._sum_neighbours
    max_task_counts = []

    def count_tasks_and_sum(edges, dimensions):
        task_counts = (
            edges.select("source", F.spark_partition_id())
            .distinct()
            .groupBy("source")
            .count()
        )
        max_task_counts.append(
            max(count for _, count in collect_sorted_rows(task_counts))
        )
        return original_sum_neighbours(edges, dimensions)

    monkeypatch.setattr(embedding, "_sum_neighbours", count_tasks_and_sum)
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        vectors = embedding.embed_nodes(
            make_df(spark, CLIQUE, EDGE_SCHEMA).repartition(20), dimensions=4
        )
    assert vectors.count() == NUM_NODES
    assert max(max_task_counts) <= max(
        math.isqrt(spark.sparkContext.defaultParallelism), 2
    )
