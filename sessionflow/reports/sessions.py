"""Session reports: size, timing, concurrency and sensitivity to the inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import so_far, sum_if, sum_columns
from sessionflow.functions.events import has_type, revenue, source_token
from sessionflow.functions.sessions import opens_session, session_id
from sessionflow.functions.times import (
    HOUR_SECONDS,
    day_start_second,
    floor_div,
    local_date,
    local_time,
    local_week,
    week_start,
)
from sessionflow.operators.calendar import period_start
from sessionflow.operators.histograms import percentile, with_running_count
from sessionflow.operators.slots import (
    SESSION_KEY,
    SLOT_KEY,
    aggregate_session_details,
    build_session_slots,
    aggregate_sessions,
    with_slot,
)
from sessionflow.operators.timing import filter_identified_events
from sessionflow.reports.weekly import WEEK
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize

GAP_LIMITS = (60, 300, 900, 1800, 3600)


def session_summary(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, **extra_counts: Column
) -> DataFrame:
    """Return one row per session with its id, start, end, size, distinct products and purchases.

    Each entry in `extra_counts` adds a column counting the session's events that match a condition.
    """
    aggregations = [
        F.count_if(has_type("purchase")).alias("purchase_count"),
        F.sum(revenue()).alias("revenue"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in extra_counts.items()
        ),
    ]
    sessions = (
        aggregate_session_details(
            events, rule, {"product_id": F.col("product_id")}, aggregations
        )
        .groupBy(*SESSION_KEY, "session_start_time_kst")
        .agg(
            local_time(F.max("last_second"), rule.zone).alias("session_end_time_kst"),
            (F.max("last_second") - F.min("first_second")).alias("duration_seconds"),
            *sum_columns("event_count"),
            F.count_distinct("product_id").alias("product_count"),
            *sum_columns("purchase_count", "revenue", *extra_counts),
        )
    )
    return sessions.select(session_id().alias("generated_session_id"), "*").drop(
        "session_seq"
    )


def weekly_engagement(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute bounce rate, conversion rate, depth and duration percentiles by session start week.

    Exact percentiles come from a histogram of whole seconds, so no task sorts a week's sessions.
    """
    histogram = (
        aggregate_sessions(events, rule, bought=(F.max, has_type("purchase")))
        .groupBy(week_start("session_start_time_kst").alias(WEEK), "duration_seconds")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("event_count") == 1).alias("bounces"),
            F.count_if("bought").alias("conversions"),
            *sum_columns("event_count"),
        )
    )
    session_count = F.sum("sessions")
    return (
        with_running_count(histogram, WEEK, "duration_seconds", "sessions")
        .groupBy(WEEK)
        .agg(
            session_count.alias("session_count"),
            (F.sum("bounces") / session_count).alias("bounce_rate"),
            (F.sum("conversions") / session_count).alias("conversion_rate"),
            (F.sum("event_count") / session_count).alias("mean_events"),
            percentile("duration_seconds", 50).alias("p50_seconds"),
            percentile("duration_seconds", 90).alias("p90_seconds"),
        )
    )


def automated_sessions(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    min_events: int = 50,
    max_mean_gap_seconds: float = 15.0,
) -> DataFrame:
    """Find high-volume, high-rate sessions of identified users, with their peak events per minute.

    The 60-second sliding window is partitioned by hour, and each partition includes the first 59
    seconds of the next, so even a session that runs for weeks is spread over many tasks.
    """
    identified_events = filter_identified_events(events)
    session_window = Window.partitionBy(*SESSION_KEY)
    event_count = F.sum("event_count").over(session_window)
    duration = F.max("last_second").over(session_window) - F.min("first_second").over(
        session_window
    )
    summary_columns = ("session_start_time_kst", "event_count", "mean_gap_seconds")
    flagged_slots = (
        build_session_slots(identified_events, rule)
        .withColumns(
            {
                "event_count": event_count,
                "mean_gap_seconds": F.try_divide(duration, event_count - 1),
            }
        )
        .filter(F.col("event_count") >= min_events)
        .filter(F.col("mean_gap_seconds") < max_mean_gap_seconds)
        .select(*SLOT_KEY, "session_seq", *summary_columns)
    )

    second = F.col("event_second")
    hours = F.sequence(
        floor_div(second - 59, HOUR_SECONDS), floor_div(second, HOUR_SECONDS)
    )
    minute_window = (
        Window.partitionBy(*SESSION_KEY, "hour").orderBy(second).rangeBetween(0, 59)
    )
    return (
        with_slot(identified_events.groupBy("user_id", second).count(), rule)
        .join(flagged_slots, list(SLOT_KEY))
        .withColumn("hour", F.explode(hours))
        .withColumn("minute_events", F.sum("count").over(minute_window))
        .groupBy(*SESSION_KEY, *summary_columns)
        .agg(F.max("minute_events").alias("peak_minute_events"))
        .drop("session_seq")
    )


def gap_sensitivity(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    gap_limits: Sequence[int] = GAP_LIMITS,
) -> DataFrame:
    """Compute weekly session counts, sizes and durations for each inactivity gap in `gap_limits`.

    Slots built for the smallest gap are valid for larger ones, so all limits share one scan and
    one sort.
    """
    slots = build_session_slots(events, replace(rule, gap_seconds=min(gap_limits)))
    running_window = so_far(Window.partitionBy("user_id").orderBy("last_second"))
    first_second = F.col("first_second")
    prev_second = F.col("prev_second")

    def build_variant(limit: int) -> Column:
        is_start = opens_session(first_second - prev_second, limit)
        return F.struct(
            F.lit(limit).alias("gap_limit"),
            F.max(F.when(is_start, first_second))
            .over(running_window)
            .alias("start_second"),
            is_start.alias("opens"),
            (
                F.col("last_second")
                - F.when(is_start, first_second).otherwise(prev_second)
            ).alias("seconds"),
        )

    session_count = F.count_if("opens")
    return (
        slots.withColumn(
            "variants",
            F.array([build_variant(limit) for limit in sorted(set(gap_limits))]),
        )
        .select("event_count", F.inline("variants"))
        .groupBy("gap_limit", local_week("start_second", rule.zone).alias(WEEK))
        .agg(
            session_count.alias("session_count"),
            (F.sum("event_count") / session_count).alias("mean_events"),
            (F.sum("seconds") / session_count).alias("mean_duration_seconds"),
        )
    )


def boundary_crossings(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count active, started, carried-in and carried-out sessions per day and per week."""
    period_window = Window.partitionBy(*SESSION_KEY, "grain").orderBy("period_start")
    day = local_date("first_second", rule.zone)
    return (
        build_session_slots(events, rule)
        .withColumn("grain", F.explode(F.lit(["day", "week"])))
        .groupBy(
            *SESSION_KEY,
            "grain",
            period_start(F.col("grain"), day).alias("period_start"),
        )
        .agg(*sum_columns("event_count"))
        .withColumns(
            {
                "came_in": F.lag("period_start").over(period_window).isNotNull(),
                "goes_on": F.lead("period_start").over(period_window).isNotNull(),
            }
        )
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("active_sessions"),
            F.count_if(~F.col("came_in")).alias("started_sessions"),
            F.count_if("came_in").alias("carried_in"),
            F.count_if("goes_on").alias("carried_out"),
            sum_if(F.col("came_in"), "event_count").alias("carried_in_events"),
        )
    )


def peak_concurrency(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute daily peak concurrent sessions, when the peak first occurs, and total open time.

    Uses a sweep line: sessions become +1 and -1 deltas that are summed per second, so a day's
    running sum processes at most one row per second.
    """
    days = F.sequence(
        local_date("first_second", rule.zone), local_date("last_second", rule.zone)
    )
    start = F.greatest("first_second", day_start_second("day_kst", rule.zone))
    end = F.least(
        F.col("last_second") + 1, day_start_second(F.date_add("day_kst", 1), rule.zone)
    )
    deltas = F.stack(F.lit(2), start, F.lit(1), end - start, end, F.lit(-1))
    day_window = Window.partitionBy("day_kst").orderBy("second")
    peak_second = F.min_by("second", F.struct(-F.col("open_sessions"), "second"))
    return (
        aggregate_sessions(events, rule)
        .withColumn("day_kst", F.explode(days))
        .select("day_kst", deltas.alias("second", "change", "open_seconds"))
        .groupBy("day_kst", "second")
        .agg(*sum_columns("change", "open_seconds"))
        .withColumn("open_sessions", F.sum("change").over(so_far(day_window)))
        .groupBy("day_kst")
        .agg(
            F.max("open_sessions").alias("peak_sessions"),
            local_time(peak_second, rule.zone).alias("peak_time_kst"),
            *sum_columns("open_seconds"),
        )
    )


def source_token_agreement(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count sessions by week and by how they map to the source system's session tokens.

    Tokens and sessions are aggregated without being collected into arrays, so one token can span
    any number of sessions.
    """
    session_tokens = (
        aggregate_session_details(events, rule, keys={"token": source_token()})
        .groupBy(
            *SESSION_KEY, week_start("session_start_time_kst").alias(WEEK), "token"
        )
        .agg(*sum_columns("event_count"))
    )
    session_tokens = materialize(session_tokens, "token-uses")
    shared_tokens = (
        session_tokens.dropna(subset=["token"])
        .groupBy("token")
        .count()
        .filter(F.col("count") > 1)
    )
    agreement = (
        F.when(F.col("tokens") == 0, "no_token")
        .when(F.col("tokens") > 1, "several_tokens")
        .when(F.col("count").isNotNull(), "shared_token")
        .otherwise("one_to_one")
    )
    return (
        session_tokens.groupBy(*SESSION_KEY, WEEK)
        .agg(
            F.count("token").alias("tokens"),
            F.min("token").alias("token"),
            *sum_columns("event_count"),
        )
        .groupBy(WEEK, "tokens", "token")
        .agg(F.count("*").alias("session_count"), *sum_columns("event_count"))
        .join(shared_tokens, "token", "left")
        .groupBy(WEEK, agreement.alias("agreement"))
        .agg(*sum_columns("session_count", "event_count"))
    )
