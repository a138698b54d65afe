"""Optimizer barriers that prevent expression inlining and pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent the optimizer from inlining its expression.

    Spark inlines a plain projection into every filter that uses it, which doubles the cost of
    parsing a timestamp and then validating it. It cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown and column pruning."""
    return df.select(F.stack(F.lit(1), *df.columns).alias(*df.columns))
