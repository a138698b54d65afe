"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.joins import skew_join
from sessionflow.runtime import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest node reachable over two-column `edges`.

    The smallest node of a component has no output row. Long chains shrink geometrically, the
    edge count never grows, and neighbours are aggregated without building adjacency lists.
    """
    endpoints = [F.col(name) for name in edges.columns]
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("component")
    )
    with Scratch(edges.sparkSession, "components") as scratch:
        while True:
            oriented_edges = scratch.save(
                oriented_edges.filter(F.col("node") > F.col("component")).distinct()
            )
            min_neighbours, metrics = scratch.save_measured(
                _min_neighbours(oriented_edges), unsettled=F.count_if("unsettled")
            )
            if not metrics.get("unsettled"):
                return materialize(oriented_edges, "components")
            oriented_edges = _small_star(_large_star(oriented_edges, min_neighbours))


def _min_neighbours(oriented_edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour (or itself), flagged if not a star centre or leaf."""
    both_directions = F.stack(F.lit(2), "node", "component", "component", "node").alias(
        "node", "other"
    )
    min_neighbour = F.least(F.min("other"), "node")
    not_converged = (min_neighbour < F.col("node")) & (F.count("*") > 1)
    return (
        oriented_edges.select(both_directions)
        .groupBy("node")
        .agg(min_neighbour.alias("lowest"), not_converged.alias("unsettled"))
    )


def _large_star(oriented_edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    targets = min_neighbours.select(F.col("node").alias("component"), "lowest")
    return oriented_edges.join(targets, "component").select(
        "node", F.col("lowest").alias("component")
    )


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = oriented_edges.groupBy("node").agg(
        F.min("component").alias("lowest")
    )
    neighbour_edges = skew_join(oriented_edges, min_neighbours, "node").select(
        "component", "lowest"
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "component")
