"""User activity, traffic and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_if, sum_columns
from sessionflow.functions.events import revenue, event_type_indicator
from sessionflow.functions.times import local_date, local_time, local_week
from sessionflow.operators.calendar import (
    date_span,
    fill_calendar,
    latest_date,
    period_start,
)
from sessionflow.operators.slots import build_session_slots
from sessionflow.operators.timing import filter_identified_events
from sessionflow.reports.weekly import WEEK
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize

ROLLING_WINDOW_DAYS = (1, 7, 28)
HOURS_PER_WEEK = 168


def activity_by_period(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Report daily, weekly and monthly events, users, buyers, session starts and revenue in one scan."""
    metric_cols = ("event_count", "purchases", "sessions_started", "revenue")
    slots = build_session_slots(
        events,
        rule,
        purchases=(F.sum, event_type_indicator("purchase")),
        revenue=(F.sum, revenue()),
    )
    user_days = (
        slots.withColumn("sessions_started", F.col("opens_session").cast("long"))
        .groupBy("user_id", local_date("first_second", rule.zone).alias("day"))
        .agg(*sum_columns(*metric_cols))
    )
    return (
        user_days.withColumn("grain", F.explode(F.lit(["day", "week", "month"])))
        .withColumn("period_start", period_start(F.col("grain"), F.col("day")))
        .groupBy("user_id", "grain", "period_start")
        .agg(*sum_columns(*metric_cols))
        .groupBy("grain", "period_start")
        .agg(
            *sum_columns("event_count"),
            F.count("user_id").alias("active_users"),
            F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
            *sum_columns("sessions_started", "revenue"),
        )
    )


def rolling_active_users(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count exact distinct users over the trailing 1, 7 and 28 days for each calendar day.

    Each user is counted once, by their latest active day. Active days are aggregated by date and
    the interval until the next one, so only counts, not user rows, are exploded across dates.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_counts = (
        events.select("user_id", local_date("event_second", rule.zone).alias("day"))
        .distinct()
        .withColumn(
            "stretch",
            F.least(
                F.datediff(next_active_day, "day"), F.lit(max(ROLLING_WINDOW_DAYS))
            ),
        )
        .groupBy("day", "stretch")
        .agg(F.count("user_id").alias("users"))
    )
    calendar = date_span(interval_counts, "day").select(
        F.col("day").alias("day_kst"), F.lit(True).alias("in_calendar")
    )
    rolling_counts = {
        f"users_{days}d": sum_if(F.col("age") < days, "users")
        for days in ROLLING_WINDOW_DAYS
    }
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stretch") - 1))
        )
        .withColumn("day_kst", F.date_add("day", F.col("age")))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day_kst")
        .agg(
            F.bool_or("in_calendar").alias("in_calendar"),
            *(user_count.alias(name) for name, user_count in rolling_counts.items()),
        )
        .filter("in_calendar")
        .select(
            "day_kst",
            *rolling_counts,
            F.try_divide("users_1d", "users_28d").alias("stickiness"),
        )
    )


def retention_cohorts(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    cohort_activity = (
        _distinct_user_weeks(events, rule)
        .withColumn("cohort_week", F.min(WEEK).over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", WEEK)
        .agg(F.count("*").alias("active_users"))
    )
    week_range = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    cohort_grid = (
        cohort_activity.filter(F.col(WEEK) == F.col("cohort_week"))
        .withColumn("last_week", latest_date(cohort_activity, WEEK))
        .select(
            "cohort_week",
            F.col("active_users").alias("cohort_users"),
            F.explode(week_range).alias(WEEK),
        )
    )
    return (
        cohort_grid.join(cohort_activity, ["cohort_week", WEEK], "left")
        .fillna(0)
        .select(
            "cohort_week",
            (F.datediff(WEEK, "cohort_week") / 7).cast("int").alias("week_offset"),
            "cohort_users",
            "active_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
    )


def growth_accounting(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count lapsed users."""
    gap_days = F.datediff(
        WEEK, F.lag(WEEK).over(Window.partitionBy("user_id").orderBy(WEEK))
    )
    weekly_counts = (
        _distinct_user_weeks(events, rule)
        .withColumn("away_days", gap_days)
        .groupBy(WEEK)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("away_days").isNull()).alias("new_users"),
            F.count_if(F.col("away_days") == 7).alias("retained_users"),
            F.count_if(F.col("away_days") > 7).alias("returning_users"),
        )
    )
    prev_week_counts = weekly_counts.select(
        F.explode(F.array(F.date_add(WEEK, 7))).alias(WEEK),
        F.col("active_users").alias("users_before"),
    )
    return (
        fill_calendar(weekly_counts, WEEK, step_days=7)
        .join(prev_week_counts, WEEK, "left")
        .fillna(0)
        .withColumn("lapsed_users", F.col("users_before") - F.col("retained_users"))
        .drop("users_before")
    )


def hour_of_week_traffic(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count events, purchases, users and session starts for each of the week's 168 local hours."""
    local_ts = local_time("first_second", rule.zone)
    traffic = (
        build_session_slots(
            events, rule, purchase_count=(F.sum, event_type_indicator("purchase"))
        )
        .groupBy(
            "user_id",
            (F.weekday(local_ts.cast("date")) * 24 + F.hour(local_ts)).alias("hour_no"),
        )
        .agg(
            *sum_columns("event_count", "purchase_count"),
            F.count_if("opens_session").alias("starts"),
        )
        .groupBy("hour_no")
        .agg(
            *sum_columns("event_count", "purchase_count"),
            F.count("user_id").alias("active_users"),
            F.sum("starts").alias("sessions_started"),
        )
    )
    hours = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("hour_no")
    return (
        hours.join(traffic, "hour_no", "left")
        .fillna(0)
        .select(
            (F.floor(F.col("hour_no") / 24) + 1).cast("int").alias("weekday_no"),
            (F.col("hour_no") % 24).cast("int").alias("hour_kst"),
            *traffic.columns[1:],
        )
    )


def user_totals(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each identified user's event time range and activity, session and purchase totals."""
    slots = build_session_slots(
        filter_identified_events(events),
        rule,
        purchase_count=(F.sum, event_type_indicator("purchase")),
        revenue=(F.sum, revenue()),
    )
    interval_start = F.when(F.col("opens_session"), F.col("first_second")).otherwise(
        F.col("prev_second")
    )
    return slots.groupBy("user_id").agg(
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.count_distinct(local_date("first_second", rule.zone)).alias("active_days"),
        F.count_if("opens_session").alias("session_count"),
        F.sum(F.col("last_second") - interval_start).alias("session_seconds"),
        *sum_columns("event_count", "purchase_count", "revenue"),
    )


def user_profiles(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute recency, frequency, session time, revenue and top category per identified user."""
    top_categories = (
        events.dropna(subset=["user_id", "category_id"])
        .groupBy("user_id", "category_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(F.struct(-F.col("count"), "category_id")).category_id.alias(
                "top_category_id"
            )
        )
    )
    totals = materialize(user_totals(events, rule), "user-totals")
    last_day = local_date("last_second", rule.zone)
    return totals.join(top_categories, "user_id", "left").select(
        "user_id",
        local_time("first_second", rule.zone).alias("first_seen_kst"),
        local_time("last_second", rule.zone).alias("last_seen_kst"),
        F.datediff(totals.agg(F.max(last_day)).scalar(), last_day).alias(
            "recency_days"
        ),
        "active_days",
        "session_count",
        "session_seconds",
        "purchase_count",
        "revenue",
        "top_category_id",
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a deterministic sample of users, keeping their sessions intact.

    Sampling depends only on the user id and the seed, so a larger fraction selects a superset of
    the users in a smaller one.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11) / 2.0**53
    )
    return filter_identified_events(events).filter(normalized_hash < fraction)


def _distinct_user_weeks(events: DataFrame, rule: SessionRule) -> DataFrame:
    week = local_week("event_second", rule.zone).alias(WEEK)
    return filter_identified_events(events).select("user_id", week).distinct()
