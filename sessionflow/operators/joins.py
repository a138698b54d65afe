"""Join helpers for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.barrier import with_column_barrier


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality, and keep the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    predicates = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), predicates, how).drop(
        *right_keys.values()
    )


def skew_join(
    df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to per-key aggregates so that adaptive query execution (AQE) can split a hot key.

    By default, AQE splits skewed partitions only if both join inputs come directly from a shuffle
    and no downstream operator relies on the output partitioning. Barriers on the join key before
    and after the join satisfy both conditions.
    """
    joined = df.join(with_column_barrier(aggregates, key, F.col(key)), key, how)
    return with_column_barrier(joined, key, F.col(key))
