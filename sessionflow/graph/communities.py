"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.graph.components import connected_components
from sessionflow.graph.grid import Grid, band_of
from sessionflow.graph.linear import NotConverged
from sessionflow.operators.joins import skew_join
from sessionflow.runtime import Scratch, materialize, ship_package

MAX_PASSES_PER_LEVEL = 200
# Cap the move probability: if all nodes moved at once, neighbours would keep swapping communities.
MOVING_SHARE = 0.8
# Approximate edge count bounds per band (hash bucket of nodes). Each task scores one band's moves.
MIN_BAND_EDGES = 20_000
MAX_BAND_EDGES = 2_500_000


def modularity_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Assign each `node` to a connected `community`, labelled with its smallest node id.

    `edges` has `source`, `target` and `weight`, with every edge in both directions. Nodes move to
    the neighbouring community with the highest modularity gain, until the total gain of the
    remaining moves is below `tolerance`. Communities are then contracted into the nodes of a
    smaller graph, and the process repeats until a level makes no moves.
    """
    ship_package(edges.sparkSession)
    with Scratch(edges.sparkSession, "communities") as scratch:
        graph = edges = scratch.save(edges)
        nodes, total_weight = _init_singleton_communities(graph, scratch)
        membership = nodes.select("node", "community")
        while total_weight:
            updated_nodes = _run_local_moves(
                graph, nodes, total_weight, tolerance, scratch
            )
            if updated_nodes is nodes:
                break
            community_mapping = updated_nodes.selectExpr(
                "node AS community", "community AS merged"
            )
            merged = membership.join(community_mapping, "community")
            membership = scratch.save(merged.selectExpr("node", "merged AS community"))
            graph = scratch.save(_contract_graph(graph, updated_nodes))
            nodes, _ = _init_singleton_communities(graph, scratch)
        return materialize(
            _split_disconnected_communities(edges, membership), "communities"
        )


def _init_singleton_communities(
    graph: DataFrame, scratch: Scratch
) -> tuple[DataFrame, float | None]:
    """Return the nodes, each with its `degree` and own community, and the graph's total weight."""
    nodes = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").cast("double").alias("degree")
    )
    nodes, metrics = scratch.save_measured(
        nodes.withColumn("community", F.col("node")), total=F.sum("degree")
    )
    return nodes, metrics.get("total")


def _run_local_moves(
    graph: DataFrame,
    nodes: DataFrame,
    total_weight: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Run local moves to convergence. Return the same `nodes` object if already converged."""
    num_bands = _band_count(graph)
    edge_blocks = scratch.save(_build_edge_blocks(graph, nodes, num_bands))
    for seed in range(MAX_PASSES_PER_LEVEL):
        proposals = _propose_moves(edge_blocks, num_bands, nodes, total_weight)
        proposals, metrics = scratch.save_measured(proposals, gain=F.sum("gain"))
        if 2 * metrics["gain"] / total_weight < tolerance:
            return nodes
        nodes = scratch.save(_apply_moves(proposals, total_weight, seed))
    raise NotConverged(f"nodes still move after {MAX_PASSES_PER_LEVEL} passes")


def _band_count(graph: DataFrame) -> int:
    """Return the number of bands: a multiple of the core count, or fewer for a small graph."""
    num_edges = graph.count()
    num_cores = graph.sparkSession.sparkContext.defaultParallelism
    bands_per_core = math.ceil(num_edges / (num_cores * MAX_BAND_EDGES))
    return min(num_cores * bands_per_core, math.ceil(num_edges / MIN_BAND_EDGES))


def _build_edge_blocks(graph: DataFrame, nodes: DataFrame, num_bands: int) -> DataFrame:
    """Group edges into one row per source `band` and target `node`, to be shuffled as a unit.

    A zero-weight self-loop makes each node's current community a candidate and ensures that the
    node appears in its own band.
    """
    return (
        graph.filter(F.col("source") != F.col("target"))
        .selectExpr("source", "target AS node", "nvl(double(weight), 0D) AS weight")
        .union(nodes.select("node", "node", F.lit(0.0)))
        .withColumn("band", band_of("source", num_bands))
        .repartition("node", "band")
        .groupBy("node", "band")
        .agg(F.collect_list(F.struct("source", "weight")).alias("edges"))
        .selectExpr(
            "node", "band", "edges.source AS sources", "edges.weight AS weights"
        )
    )


def _propose_moves(
    edge_blocks: DataFrame, num_bands: int, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's best community (`option`) and its `gain`, assuming no other node moves."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    output_template = nodes.selectExpr("*", "community AS option", "degree AS gain")
    return (
        edge_blocks.join(skew_join(nodes, volumes, "community"), "node")
        .withColumn("own", band_of("node", num_bands) == F.col("band"))
        .repartitionById(num_bands, "band")
        .groupBy("band")
        .applyInArrow(
            lambda band: _best_moves_for_band(band, total_weight),
            output_template.schema,
        )
    )


def _best_moves_for_band(band: pa.Table, total_weight: float) -> pa.Table:
    """Propose moves for one band. Ties go to the current community, then to the highest id."""
    band_nodes = band.select(["node", "degree", "community"]).filter(band["own"])
    candidates = pc.unique(band["community"]).sort()

    def find_indices(
        values: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        return pc.index_in(values, value_set).to_numpy().astype(np.int64)

    block_sizes = pc.list_value_length(band["sources"]).to_numpy()
    pair_keys = find_indices(
        pc.list_flatten(band["sources"]), band_nodes["node"]
    ) * len(candidates)
    pair_keys += np.repeat(find_indices(band["community"], candidates), block_sizes)
    pair_keys, edge_pair_idx = np.unique(pair_keys, return_inverse=True)
    pair_weights = np.bincount(
        edge_pair_idx, pc.list_flatten(band["weights"]).to_numpy()
    )
    node_idx, candidate_idx = np.divmod(pair_keys, len(candidates))

    is_current = (
        candidate_idx == find_indices(band_nodes["community"], candidates)[node_idx]
    )
    degree = band_nodes["degree"].fill_null(0).to_numpy()[node_idx]
    volume = (
        band["volume"]
        .fill_null(0)
        .to_numpy()[find_indices(candidates, band["community"])]
    )
    scores = (
        pair_weights
        - degree * (volume[candidate_idx] - degree * is_current) / total_weight
    )
    offsets = np.searchsorted(node_idx, np.arange(len(band_nodes)))
    best_scores = np.maximum.reduceat(scores, offsets)
    best_idx = np.maximum.reduceat(
        np.where(scores == best_scores[node_idx], candidate_idx, 0), offsets
    )
    gain = best_scores - scores[is_current]
    selected = candidates.take(np.where(gain > 0, best_idx, candidate_idx[is_current]))
    return band_nodes.append_column("option", selected).append_column(
        "gain", pa.array(gain)
    )


def _apply_moves(proposals: DataFrame, total_weight: float, seed: int) -> DataFrame:
    """Apply a random subset of the proposed moves.

    Concurrent moves into one community reduce each other's gains, and a hub would attract far too
    many. A move's probability is therefore the fraction of competing volume its gain can offset.
    """
    improving_moves = proposals.filter(F.col("gain") > 0)
    incoming_volume = improving_moves.groupBy("option").agg(
        F.sum("degree").alias("demand")
    )
    break_even_volume = F.try_divide(F.col("gain") * total_weight, "degree")
    move_probability = F.least(
        F.lit(MOVING_SHARE),
        F.try_divide(break_even_volume, F.col("demand") - F.col("degree")),
    )
    random_value = (
        F.pmod(F.xxhash64(F.lit(seed), "node", "degree"), 1_000_000) / 1_000_000
    )
    community = F.when(random_value < move_probability, F.col("option")).otherwise(
        F.col("community")
    )
    joined = skew_join(proposals, incoming_volume, "option", "left")
    return joined.select("node", "degree", community.alias("community"))


def _contract_graph(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Contract each community into a single node, summing the edge weights."""
    return (
        _join_community_labels(graph, nodes)
        .groupBy("source_community", "target_community")
        .agg(*sum_columns("weight"))
        .toDF("source", "target", "weight")
    )


def _join_community_labels(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    labels = {
        endpoint: nodes.selectExpr(
            f"node AS {endpoint}", f"community AS {endpoint}_community"
        )
        for endpoint in ("source", "target")
    }
    return Grid(graph.sparkSession, nodes.count()).join(graph, **labels)


def _split_disconnected_communities(
    edges: DataFrame, membership: DataFrame
) -> DataFrame:
    """Split communities into their connected components, which never decreases modularity."""
    internal_edges = _join_community_labels(
        edges.filter(F.col("source") < F.col("target")), membership
    ).filter(F.col("source_community") == F.col("target_community"))
    components = connected_components(internal_edges.select("source", "target"))
    return membership.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("community")
    )
