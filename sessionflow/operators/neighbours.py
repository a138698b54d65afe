"""`lag` and `lead` over a group that is too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators.barrier import with_pushdown_barrier
from sessionflow.operators.lanes import with_range_bucket


def with_lag_and_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add `previous` and `next`: the lag and lead of `value` per group. `value` must be non-null.

    `block_col` splits a group into ordered ranges, such as time slots, and oversized blocks are
    split further into range buckets. Each bucket is sorted independently, and only its first and
    last rows go through a window over the whole group.
    """
    bucket_window = Window.partitionBy(*group_cols, block_col, "lane").orderBy(
        *order_cols
    )
    group_window = Window.partitionBy(*group_cols).orderBy(
        block_col, "lane", F.col("previous").isNotNull()
    )
    # The barrier keeps the input plan identical in every branch, so Spark reuses its shuffles.
    windowed = with_range_bucket(
        with_pushdown_barrier(df), [*group_cols, block_col], order_cols
    ).withColumns(
        {
            "previous": F.lag(value).over(bucket_window),
            "next": F.lead(value).over(bucket_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    boundary_rows = windowed.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value).over(group_window)),
            "next": F.coalesce("next", F.lead(value).over(group_window)),
        }
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows).drop("lane")
