"""2D edge partitioning, to join node attributes to edges without shuffling one copy per edge.

Nodes are hashed into a few buckets (bands), and each edge is assigned to the partition (cell) given
by its source and target bands. A node's attributes are replicated once per cell in its band, and
only those cells produce partial sums for it. There is about one cell per core, so this shuffle
volume scales with the number of nodes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum nodes per task for a shuffle hash join. Above it, a sort-merge join gives the same result.
NODES_PER_TASK = 500_000


def band_of(node: str, num_bands: int) -> Column:
    """Hash the node id to a deterministic band index in `[0, num_bands)`."""
    return F.pmod(F.xxhash64(node), F.lit(num_bands)).cast("int")


class Grid:
    """A 2D edge partitioner for a graph of `node_count` nodes."""

    def __init__(self, spark: SparkSession, node_count: int) -> None:
        num_cores = max(spark.sparkContext.defaultParallelism, 4)
        self._bands = {
            "source": num_cores // math.isqrt(num_cores),
            "target": math.isqrt(num_cores),
        }
        self._node_count = node_count

    def join(self, edges: DataFrame, **node_attrs: DataFrame) -> DataFrame:
        """Inner-join edges to node attributes. Each keyword (`source`, `target`) is a join key."""
        joined = self._dealt(edges, "source", "target")
        for endpoint, attrs_df in node_attrs.items():
            fits_in_memory = self._node_count <= NODES_PER_TASK * self._bands[endpoint]
            replicated = self._dealt(attrs_df, endpoint).hint(
                "shuffle_hash" if fits_in_memory else "merge"
            )
            joined = joined.join(replicated, ["cell", endpoint])
        return joined.drop("cell")

    def _dealt(self, rows: DataFrame, *endpoints: str) -> DataFrame:
        """Repartition by `cell`, replicating each row to every cell matching its `endpoints`."""
        banded = rows
        for endpoint, num_bands in self._bands.items():
            band = (
                band_of(endpoint, num_bands)
                if endpoint in endpoints
                else F.explode(F.lit(list(range(num_bands))))
            )
            banded = banded.withColumn(f"{endpoint}_band", band)
        cell = F.col("source_band") * self._bands["target"] + F.col("target_band")
        num_cells = math.prod(self._bands.values())
        return banded.select(*rows.columns, cell.alias("cell")).repartitionById(
            num_cells, "cell"
        )
