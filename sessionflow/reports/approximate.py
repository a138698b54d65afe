"""Approximate metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.events import source_token
from sessionflow.functions.times import local_date, local_week
from sessionflow.operators.calendar import (
    date_span,
    explode_following_days,
    latest_date,
)
from sessionflow.operators.gaps import gap_counts, slots_with_seconds
from sessionflow.operators.histograms import percentile, with_running_count
from sessionflow.operators.slots import number_sessions, aggregate_sessions_from_slots
from sessionflow.operators.timing import filter_identified_events
from sessionflow.reports.weekly import WEEK
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize
from sessionflow.schema import build_schema

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
PERCENT_POINTS = (25, 50, 75, 90, 99)
SKETCHES_PER_MERGE = 1_000

DAILY_SKETCH_SCHEMA = build_schema(users=BinaryType(), day_kst=DateType())


def _hll_sketch(value: Column | str) -> Column:
    return F.hll_sketch_agg(value, SKETCH_LOG_SIZE)


def _sketch_merge_bucket() -> Column:
    """Bucket the per-partition sketches so that a two-stage merge can distribute the work."""
    return F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)


def weekly_distincts(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count events exactly and estimate distinct users, source sessions and products per week."""
    sketches = {
        "approx_users": _hll_sketch("user_id"),
        "approx_source_sessions": _hll_sketch(source_token()),
        "approx_products": _hll_sketch("product_id"),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketches
    )
    return (
        events.groupBy(
            local_week("event_second", rule.zone).alias(WEEK), _sketch_merge_bucket()
        )
        .agg(
            F.count("*").alias("event_count"),
            *(s.alias(name) for name, s in sketches.items()),
        )
        .groupBy(WEEK)
        .agg(*sum_columns("event_count"), *estimates)
    )


def build_daily_user_sketches(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Build one HyperLogLog user sketch (at most 16 KiB) per day, to store in daily partitions."""
    return (
        events.groupBy(
            local_date("event_second", rule.zone).alias("day_kst"),
            _sketch_merge_bucket(),
        )
        .agg(_hll_sketch("user_id").alias("users"))
        .groupBy("day_kst")
        .agg(F.hll_union_agg("users").alias("users"))
    )


def estimate_rolling_users(
    sketches: DataFrame, windows: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct users in each calendar day's trailing windows from daily sketches."""
    age_days = F.datediff("report_day", "day_kst")
    merged = {
        days: F.hll_union_agg(F.when(age_days < days, F.col("users")))
        for days in windows
    }
    estimates = (
        sketches.withColumn(
            "report_day", explode_following_days("day_kst", 0, max(windows) - 1)
        )
        .groupBy("report_day")
        .agg(
            *(
                F.hll_sketch_estimate(merged[n]).alias(f"approx_users_{n}d")
                for n in windows
            )
        )
        .withColumnRenamed("report_day", "day_kst")
    )
    calendar = date_span(sketches.select("day_kst"), "day_kst")
    return calendar.join(estimates, "day_kst", "left").fillna(0)


def week_overlap(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Estimate user union and intersection sizes for each pair of weeks using theta sketches."""
    weekly_sketches = materialize(
        filter_identified_events(events)
        .groupBy(
            local_week("event_second", rule.zone).alias("week_a"),
            _sketch_merge_bucket(),
        )
        .agg(F.theta_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users"))
        .groupBy("week_a")
        .agg(F.theta_union_agg("users", SKETCH_LOG_SIZE).alias("users_a")),
        "week-sketches",
    )
    week_range = F.sequence("week_a", "last_week", F.expr("INTERVAL 7 DAYS"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_LOG_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return (
        weekly_sketches.withColumn(
            "last_week", latest_date(weekly_sketches.select("week_a"), "week_a")
        )
        .withColumn("week_b", F.explode(week_range))
        .filter(F.col("week_b") > F.col("week_a"))
        .join(weekly_sketches.toDF("week_b", "users_b"), "week_b")
        .select(
            "week_a",
            "week_b",
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )


def session_quantiles(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    percents: Sequence[int] = PERCENT_POINTS,
) -> DataFrame:
    """Compute percentiles of event gaps, session durations and session sizes.

    An exact histogram is small enough here: the number of distinct gaps or durations is bounded
    by the log's time span in seconds, and there are far fewer distinct session sizes.
    """
    slots = materialize(slots_with_seconds(events, rule), "slot-seconds")
    session_histograms = (
        aggregate_sessions_from_slots(number_sessions(slots, rule))
        .unpivot([], ["duration_seconds", "event_count"], "metric", "value")
        .groupBy("metric", "value")
        .count()
    )
    gap_histogram = gap_counts(slots).unpivot(
        ["count"], ["gap_seconds"], "metric", "value"
    )
    values = F.array([percentile("value", percent) for percent in percents])
    percentile_map = F.map_from_arrays(F.lit(list(percents)), values)
    return (
        with_running_count(
            session_histograms.unionByName(gap_histogram), "metric", "value", "count"
        )
        .groupBy("metric")
        .agg(F.sum("count").alias("value_count"), percentile_map.alias("by_percent"))
        .select("*", F.explode("by_percent").alias("percent_point", "approx_value"))
        .select("metric", "percent_point", "value_count", "approx_value")
    )


def hot_keys(
    raw: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    share: float = 0.002,
) -> DataFrame:
    """Find values that occur in at least `share` of all rows, excluding any below half that share.

    Builds a frequent-items sketch per column in one pass, without shuffling by key value. The
    sketch is sized to keep the frequency error below a quarter of `share`, and the threshold is
    midway between the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(20 / share)
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias(
        "sketch"
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        raw.unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", _sketch_merge_bucket())
        .agg(F.count("*").alias("total"), sketch)
        .groupBy("key_column")
        .agg(*sum_columns("total"), top_items.alias("top"))
        .select(
            "total", "key_column", F.inline("top").alias("key_value", "approx_rows")
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("approx_rows") >= F.col("total") * share * 0.75)
        .drop("total")
    )
