"""Split oversized groups into ordered range buckets, like a range partitioner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.joins import null_safe_join
from sessionflow.runtime import get_shuffle_partitions

SPLIT_POINTS_PER_TASK = 8


def with_range_bucket(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `lane`, a balanced range bucket index that is non-decreasing in `order_cols` per group.

    A few rows per shuffle partition are sampled by lowest hash as split points for their groups.
    Each group thus gets buckets in proportion to its size, regardless of its value distribution,
    and most groups get only bucket 0. Rows must be unique on the group and order columns, since
    ties cannot be split across buckets.
    """
    sample_size = SPLIT_POINTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sort_key = F.struct(*order_cols)
    split_points = (
        df.orderBy(F.xxhash64(*group_cols, *order_cols), *group_cols, *order_cols)
        .limit(sample_size)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("cuts"))
    )
    bucketed = null_safe_join(
        df, F.broadcast(split_points), group_cols, "left"
    ).withColumn("lane", F.lit(0))
    # Binary search for the number of split points at or before each row.
    for bit in reversed(range(sample_size.bit_length())):
        candidate = F.col("lane") + 2**bit
        can_advance = F.try_element_at("cuts", candidate) <= sort_key
        bucketed = bucketed.withColumn(
            "lane", F.when(can_advance, candidate).otherwise(F.col("lane"))
        )
    return bucketed.drop("cuts")
