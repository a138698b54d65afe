"""Compute gaps between each user's consecutive events without shuffling or sorting raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.operators.slots import SLOT_KEY, with_slot
from sessionflow.rule import DEFAULT_RULE, SessionRule


def slots_with_seconds(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate events into activity slots with their distinct `seconds` (at most 900 per slot)."""
    seconds = F.sort_array(F.collect_set("event_second"))
    return (
        with_slot(events, rule)
        .groupBy(*SLOT_KEY)
        .agg(seconds.alias("seconds"), F.count("*").alias("event_count"))
        .withColumn("first_second", F.array_min("seconds"))
        .withColumn("last_second", F.array_max("seconds"))
    )


def gap_counts(slots: DataFrame) -> DataFrame:
    """Return the `count` of each `gap_seconds` value, given the output of `slots_with_seconds`.

    Zero-second gaps are counted without generating a row for each, since duplicate events can
    produce an unbounded number of them.
    """
    unit_count = F.lit(1).cast("long")
    gap_starts = F.slice("seconds", 1, F.size("seconds") - 1)
    intra_slot_gaps = slots.select(
        "seconds", F.posexplode(gap_starts).alias("index", "second")
    ).select(F.get("seconds", F.col("index") + 1) - F.col("second"), unit_count)
    prev_slot_end = F.lag("last_second").over(
        Window.partitionBy("user_id").orderBy("slot")
    )
    inter_slot_gaps = slots.select(
        F.col("first_second") - prev_slot_end, unit_count
    ).dropna()
    zero_gaps = slots.select(F.lit(0), F.col("event_count") - F.size("seconds"))
    return (
        intra_slot_gaps.union(inter_slot_gaps)
        .union(zero_gaps)
        .toDF("gap_seconds", "count")
        .groupBy("gap_seconds")
        .agg(*sum_columns("count"))
        .filter(F.col("count") > 0)
    )
