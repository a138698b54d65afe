"""Per-day sanity checks on the session table, run before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import finite_price
from sessionflow.functions.times import local_date
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY


def get_affected_days(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return the day partitions that loading these events would overwrite or create."""
    days = events.select(local_date("event_second", rule.zone).alias(DAY)).distinct()
    return days.select(F.col(DAY).cast("string"))


def count_rows_per_day(stored: DataFrame, count_col: str = "row_count") -> DataFrame:
    return stored.groupBy(DAY).agg(F.count("*").alias(count_col))


def compute_daily_time_ranges(stored: DataFrame) -> DataFrame:
    """Return the earliest event time, latest event time and row count for each day."""
    return stored.groupBy(DAY).agg(
        F.min("event_time_kst").alias("first_event_kst"),
        F.max("event_time_kst").alias("last_event_kst"),
        F.count("*").alias("row_count"),
    )


def compute_daily_control_totals(stored: DataFrame) -> DataFrame:
    """Compute daily control totals, which a rollback or compaction must preserve."""
    return stored.groupBy(DAY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("generated_session_id").alias("session_count"),
        F.coalesce(F.sum(finite_price()), F.lit(0.0)).alias("price_sum"),
    )


def load_effects(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether each staged day would create, shrink or replace a published partition."""
    effect = (
        F.when(F.col("published_rows") == 0, "create")
        .when(F.col("staged_rows") < F.col("published_rows"), "shrink")
        .otherwise("replace")
    )
    return (
        count_rows_per_day(staged, "staged_rows")
        .join(count_rows_per_day(stored, "published_rows"), DAY, "left")
        .fillna(0)
        .withColumn("effect", effect)
    )
