"""Ranking operators that avoid sorting an unbounded number of rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import before
from sessionflow.operators.lanes import with_range_bucket


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit on the map side too, so a hot group sends few rows through the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def rank_by_count(df: DataFrame, key: str, count_col: str, id_col: str) -> DataFrame:
    """Add a 1-based `position` per `key`, ordered by `count_col` descending and then `id_col`.

    Rows are bucketed by count, and large buckets are split further by id range. A row's position is
    its row number within its bucket plus the total size of the preceding buckets. Counts have low
    cardinality, so there are few buckets.
    """
    bucketed = with_range_bucket(df, [key, count_col], [id_col])
    bucket = [key, count_col, "lane"]
    preceding = before(Window.partitionBy(key).orderBy(F.desc(count_col), "lane"))
    offsets = (
        bucketed.groupBy(bucket)
        .agg(F.count("*").alias("size"))
        .select(
            *bucket, F.coalesce(F.sum("size").over(preceding), F.lit(0)).alias("offset")
        )
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy(*bucket).orderBy(id_col))
    position = (F.col("offset") + rank_in_bucket).alias("position")
    return bucketed.join(offsets, bucket).select(*df.columns, position)
