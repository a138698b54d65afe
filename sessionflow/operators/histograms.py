"""Compute exact integer percentiles from a histogram to avoid sorting the raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import so_far


def with_running_count(
    histogram: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add each group's `total` count and the cumulative count at each value (`reached`)."""
    window = Window.partitionBy(group_col)
    running_count = F.sum(count_col).over(so_far(window.orderBy(value_col)))
    return histogram.withColumns(
        {"reached": running_count, "total": F.sum(count_col).over(window)}
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a group's nearest-rank percentile. Requires the columns from `with_running_count`."""
    return F.min(
        F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col(value_col))
    )
