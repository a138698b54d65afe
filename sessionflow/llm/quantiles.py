"""Mergeable quantile sketches stored as tables of log buckets (DDSketch, Masson et al., 2019).

A sketch is the set of (`bucket`, `weight`) rows for one key. Sketches merge losslessly by summing
weights, for example across daily crawls or across all sources of a language. Unlike sampling-based
sketches, results do not depend on how the input is partitioned. A sketch needs about 230 buckets
per order of magnitude in its value range, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key, ignoring nulls and negative values. Zeros go to the null bucket."""
    bucket = F.ceil(F.ln(value_col) / math.log(_GROWTH)).alias("bucket")
    return (
        df.filter(F.col(value_col) >= 0)
        .groupBy(*keys, bucket)
        .agg(F.count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `keys` by summing their bucket weights."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probs: float | Column
) -> DataFrame:
    """Return each sketch's total `weight` and one quantile column per named probability.

    A quantile is the smallest bucket value whose cumulative weight fraction reaches that
    probability.
    """

    def quantile(prob: float | Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            cumulative_weight = (acc["covered"] + entry["weight"]).alias("covered")
            next_acc = F.struct(cumulative_weight, entry["bucket"].alias("bucket"))
            return F.when(acc["covered"] / F.col("weight") < prob, next_acc).otherwise(
                acc
            )

        initial = F.expr("named_struct('covered', 0L, 'bucket', buckets[0].bucket)")
        bucket = F.aggregate("buckets", initial, accumulate)["bucket"]
        return F.coalesce(2 * F.pow(_GROWTH, bucket) / (_GROWTH + 1), F.lit(0.0))

    buckets = F.sort_array(F.collect_list(F.struct("bucket", "weight")))
    agg_df = sketches.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), buckets.alias("buckets")
    )
    return agg_df.withColumns({name: quantile(p) for name, p in probs.items()}).drop(
        "buckets"
    )
