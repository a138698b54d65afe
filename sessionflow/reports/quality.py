"""Data quality checks to run on an export before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_if, sum_columns
from sessionflow.functions.events import has_type, time_form
from sessionflow.functions.times import day_key, local_date
from sessionflow.operators.calendar import fill_calendar, explode_following_days
from sessionflow.operators.sessionize import LEADING_TIE_BREAKERS
from sessionflow.operators.timing import with_event_second
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY, EVENT_COLUMNS


def null_key_audit(raw_events: DataFrame) -> DataFrame:
    """Return one row with counts of null and invalid timestamps, null user ids and clean rows."""
    has_raw_time = F.col("event_time").isNotNull()
    has_valid_time = F.col("event_second").isNotNull()
    has_user = F.col("user_id").isNotNull()
    return with_event_second(raw_events).agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_raw_time).alias("null_time_rows"),
        F.count_if(has_raw_time & ~has_valid_time).alias("invalid_time_rows"),
        F.count_if(~has_user).alias("null_user_rows"),
        F.count_if(has_valid_time & has_user).alias("clean_rows"),
    )


def duplicate_audit(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count daily duplicate rows and groups of distinct rows that tie on the leading sort keys."""
    return (
        events.withColumn("event_time", time_form())
        .groupBy("event_second", *EVENT_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        .groupBy("event_second", "user_id", *LEADING_TIE_BREAKERS)
        .agg(*sum_columns("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("surplus_rows", F.col("row_count") - F.col("distinct_rows"))
        .groupBy(day_key("event_second", rule.zone).alias(DAY))
        .agg(
            *sum_columns("row_count", "distinct_rows", "surplus_rows"),
            sum_if(has_type("purchase"), "surplus_rows").alias("surplus_purchases"),
            F.count_if(F.col("distinct_rows") > 1).alias("ambiguous_groups"),
        )
    )


def volume_anomalies(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    baseline_days: int = 7,
    factor: float = 2.0,
) -> DataFrame:
    """Compare each calendar day's row count with the median of the preceding `baseline_days`.

    A day is flagged 'low' or 'high' if it differs from the median by more than `factor` times.
    With an even number of baseline days, the upper median is used.
    """
    daily_counts = events.groupBy(
        local_date("event_second", rule.zone).alias("day")
    ).count()
    is_target_day = F.col("day") == F.col("judged_day")
    row_count = F.col("row_count")
    baseline = F.col("baseline_rows")
    median = F.when(
        F.size("earlier") == baseline_days, F.get("earlier", baseline_days // 2)
    )
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        fill_calendar(daily_counts, "day")
        .withColumn("judged_day", explode_following_days("day", 0, baseline_days))
        .groupBy("judged_day")
        .agg(
            F.max(F.when(is_target_day, F.col("count"))).alias("row_count"),
            F.sort_array(F.collect_list(F.when(~is_target_day, F.col("count")))).alias(
                "earlier"
            ),
        )
        .filter(row_count.isNotNull())
        .select(
            F.col("judged_day").cast("string").alias(DAY),
            row_count,
            median.alias("baseline_rows"),
        )
        .withColumn("status", status)
    )
