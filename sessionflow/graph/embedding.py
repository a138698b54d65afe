"""Node embeddings using iterated sparse random projection (FastRP; Chen et al., 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.graph.grid import Grid
from sessionflow.runtime import Scratch, materialize


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def embed_nodes(
    edges: DataFrame, dimensions: int = 32, hops: int = 2, seed: int = 0
) -> DataFrame:
    """Compute a unit `vector` for each `node`; similar neighbourhoods give similar vectors.

    Vectors are initialized with random signs hashed from the node id, and each hop replaces a
    vector with the weighted sum of its neighbours'. Vectors are never collected on one machine.
    `edges` has `source`, `target` and `weight`, with every edge in both directions.
    """
    random_signs = F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)),
        lambda dim: F.when(F.xxhash64(F.lit(seed), "target", dim) < 0, -1.0).otherwise(
            1.0
        ),
    )
    with Scratch(edges.sparkSession, "embedding") as scratch:
        edges = scratch.save(edges)
        targets = scratch.save(edges.select("target").distinct())
        grid = Grid(edges.sparkSession, targets.count())
        neighbours = targets.withColumn("vector", random_signs)
        vectors = _sum_neighbours(grid.join(edges, target=neighbours), dimensions)
        for _ in range(hops - 1):
            neighbours = scratch.save(vectors).withColumnRenamed("node", "target")
            vectors = _sum_neighbours(grid.join(edges, target=neighbours), dimensions)
        return materialize(vectors, "embedding")


def _sum_neighbours(edges: DataFrame, dimensions: int) -> DataFrame:
    sum_exprs = ", ".join(f"sum(weight * vector[{dim}])" for dim in range(dimensions))
    unit_vector = F.transform(
        "vector", lambda x: F.coalesce(F.try_divide(x, "length"), F.lit(0.0))
    )
    return (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.expr(f"array({sum_exprs})").alias("vector"))
        .withColumn("length", F.sqrt(dot("vector", "vector")))
        .select("node", unit_vector.cast("array<float>").alias("vector"))
    )
