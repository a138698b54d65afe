"""Run-length encoding of time series (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import so_far
from sessionflow.functions.times import DAY_SECONDS, floor_div


def value_runs(
    df: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    block_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Collapse consecutive rows with the same `value_col` into one run, summing `weight_col`.

    `df` must have one row per key and `event_second`. A run spans `from_second` to `to_second`, the
    start of the next run. Runs are detected within time blocks, and only the first and last run of
    each block are merged per key, which avoids sorting all rows of a hot key in one task.
    """
    block_window = Window.partitionBy(key, "block").orderBy("event_second")
    value_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(block_window))
    run_window = Window.partitionBy(key, "block").orderBy("from_second")
    block_runs = (
        df.withColumn("block", floor_div("event_second", block_seconds))
        .withColumn("change_second", F.when(value_changed, F.col("event_second")))
        .withColumn("from_second", F.max("change_second").over(so_far(block_window)))
        .groupBy(key, "block", "from_second", value_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumns(
            {
                "to_second": F.lead("from_second").over(run_window),
                "opens_block": F.lag("from_second").over(run_window).isNull(),
            }
        )
    )

    is_boundary = F.col("opens_block") | F.col("to_second").isNull()
    key_window = Window.partitionBy(key).orderBy("from_second")
    same_run = F.col("opens_block") & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(key_window)
    )
    merged_runs = (
        block_runs.filter(is_boundary)
        .withColumn("change_second", F.when(~same_run, F.col("from_second")))
        .withColumn("from_second", F.max("change_second").over(so_far(key_window)))
        .groupBy(key, "from_second", value_col)
        .agg(F.sum(weight_col).alias(weight_col), F.max("to_second").alias("to_second"))
        .withColumn(
            "to_second", F.coalesce("to_second", F.lead("from_second").over(key_window))
        )
    )
    return merged_runs.unionByName(
        block_runs.filter(~is_boundary).select(merged_runs.columns)
    )
