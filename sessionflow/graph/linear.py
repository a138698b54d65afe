"""Solve x = b + Ax for a sparse matrix A, as PageRank and absorbing random walks require.

Fixed-point iteration takes a hundred iterations or more. Restarted GMRES (Saad and Schultz, 1986)
takes about a quarter of that: each cycle runs a few iterations and combines their results to
minimize the residual. The vectors stay distributed; only their inner products are collected.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.runtime import Scratch, materialize, settings

PASSES_PER_CYCLE = 10
MAX_CYCLES = 200
# Target number of nodes in each task's in-memory hash table.
NODES_PER_TASK = 500_000


class NotConverged(RuntimeError):
    """Raised when the iteration limit is reached. No partial result is returned."""


def solve_fixed_point(base: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve for each node's `value`: its `base` plus the weighted values of its in-neighbors.

    `base` has columns `node` and `base`, and must list every node. `edges` has `source`, `target`
    and `weight`, with weights for which fixed-point iteration converges. On return, every node's
    residual is within `tolerance`, and nodes unreachable from any non-zero base are exactly 0.
    """
    with Scratch(base.sparkSession, "fixed-point") as scratch:
        state = scratch.save(
            base.selectExpr("node", "0D AS value", "double(base) AS r0")
        )
        edges = scratch.save(_add_self_loops(edges, state))
        best_norm = math.inf
        for _ in range(MAX_CYCLES):
            stats = state.selectExpr("max(abs(r0))", "sqrt(sum(r0 * r0))", "count(*)")
            max_residual, norm, node_count = stats.first()
            if max_residual is None or max_residual <= tolerance:
                return materialize(state.select("node", "value"), "fixed-point")
            if norm > best_norm / 10:
                state, edges = _shortcut_chains(state, edges, scratch)
            best_norm = min(best_norm, norm)
            with settings(
                scratch.spark, _iteration_shuffle_config(scratch.spark, node_count)
            ):
                state = _run_gmres_cycle(state, edges, scratch, best_norm)
    raise NotConverged(f"no fixed point within {MAX_CYCLES * PASSES_PER_CYCLE} passes")


def _iteration_shuffle_config(
    spark: SparkSession, node_count: int
) -> dict[str, object]:
    """Choose the fewest shuffle partitions that use all cores and fit the nodes in memory.

    Each task emits a partial sum for every target node of its edges. If the partition count scaled
    with the edge count, the shuffle size per iteration would grow with nodes times edges.
    """
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(node_count / NODES_PER_TASK)
    )
    return {"spark.sql.shuffle.partitions": num_tasks}


def _add_self_loops(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to each node to carry its columns through an iteration.

    Each iteration then references the previous one only once, so a cycle's query plan grows
    linearly. Edges are partitioned by target so that most aggregation happens map-side.
    """
    self_loops = state.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "true AS own"
    )
    edges = self_loops.union(edges.selectExpr("source", "target", "weight", "false"))
    return edges.hint("rebalance", "target")


def _run_gmres_cycle(
    state: DataFrame, edges: DataFrame, scratch: Scratch, best_norm: float
) -> DataFrame:
    """Update `value` using its residual r0 and the Krylov vectors r1 = A r0, r2 = A r1, etc.

    The edges are shuffled once and streamed through each iteration's hash join without sorting.
    """
    # Spark infers this filter for all iterations but the last, which would need its own shuffle.
    edges = edges.filter("source IS NOT NULL AND target IS NOT NULL")
    for step in range(PASSES_PER_CYCLE):
        state_cols = [
            F.expr(f"sum(if(own, {name}, NULL)) AS {name}")
            for name in state.columns[1:]
        ]
        state = (
            edges.join(
                state.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(*state_cols, F.expr(f"sum(weight * r{step}) AS r{step + 1}"))
        )

    # Adding r_i to the value subtracts r_i - r_(i+1) from the residual.
    diffs = [f"(r{i} - r{i + 1})" for i in range(PASSES_PER_CYCLE)]
    vectors = [*diffs, "r0"]
    upper = np.triu_indices(len(vectors))
    products = ", ".join(
        f"sum({vectors[i]} * {vectors[j]})" for i, j in zip(*upper, strict=True)
    )
    state = scratch.save(state)
    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper] = gram.T[upper] = state.selectExpr(f"array({products})").first()[0]

    coeffs = _solve_gmres_coefficients(gram, best_norm)
    correction = " + ".join(f"{coeff!r}D * r{i}" for i, coeff in enumerate(coeffs))
    residual_delta = " + ".join(
        f"{coeff!r}D * {diffs[i]}" for i, coeff in enumerate(coeffs)
    )
    return state.selectExpr(
        "node", f"value + {correction} AS value", f"r0 - ({residual_delta}) AS r0"
    )


def _solve_gmres_coefficients(gram: np.ndarray, best_norm: float) -> list[float]:
    """Solve for the least-squares coefficients of the Krylov vectors.

    Fall back to plain fixed-point iteration (all ones) if they do not halve the best residual norm
    so far. Restarted GMRES can stall, while the plain iteration always converges.
    """
    lhs, rhs = gram[:-1, :-1], gram[:-1, -1]
    scale = np.sqrt(np.diag(lhs))
    scale[scale == 0] = 1
    coeffs = (
        np.linalg.lstsq(lhs / scale / scale[:, None], rhs / scale, rcond=1e-14)[0]
        / scale
    )
    if gram[-1, -1] - coeffs @ rhs > (best_norm / 2) ** 2:
        return [1.0] * len(coeffs)
    return coeffs.tolist()


def _shortcut_chains(
    state: DataFrame, edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Bypass nodes with in-degree 1 by pointer jumping, halving the length of their chains.

    A crawler's path through otherwise unvisited pages would take one iteration per page without
    this. The solution is unchanged and the edge count does not grow.
    """
    graph_edges = edges.filter(~F.col("own"))
    chain_nodes = scratch.save(
        graph_edges.groupBy(F.col("target").alias("node"))
        .agg(
            F.count("*").alias("inputs"),
            F.min("source").alias("origin"),
            F.min("weight").alias("relay_weight"),
        )
        .filter(F.col("inputs") == 1)
        .join(state, "node")
        .selectExpr("node AS source", "origin", "relay_weight", "r0 AS relay_residual")
    )
    joined = graph_edges.join(chain_nodes, "source", "left")
    propagated = joined.selectExpr(
        "target AS node", "0D AS value", "weight * relay_residual AS r0"
    )
    state = scratch.save(
        state.union(propagated.dropna())
        .groupBy("node")
        .agg(F.sum("value").alias("value"), F.sum("r0").alias("r0"))
    )
    shortcut_edges = joined.selectExpr(
        "coalesce(origin, source) AS source",
        "target",
        "weight * nvl(relay_weight, 1D) AS weight",
    )
    return state, scratch.save(_add_self_loops(shortcut_edges, state))
