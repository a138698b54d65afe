"""Weekly active users and weekly sessions. Weeks run Monday to Sunday in local time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.times import local_date, local_week, week_start
from sessionflow.operators.slots import build_session_slots
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY

WEEK = "week_start_kst"


def user_weeks(stored_events: DataFrame) -> DataFrame:
    """Return the distinct (week, user_id) pairs that have events, including null user ids."""
    return stored_events.select(week_start(DAY).alias(WEEK), "user_id").distinct()


def count_weekly_users(stored_events: DataFrame) -> DataFrame:
    """Count distinct users per week. A week with only null user ids has a count of 0."""
    return (
        user_weeks(stored_events)
        .groupBy(WEEK)
        .agg(F.count("user_id").alias("wau_by_user_id"))
    )


def get_session_starts(stored_events: DataFrame) -> DataFrame:
    """Return one row per stored session id with its start time."""
    start = F.min("session_start_time_kst").alias("session_start_time_kst")
    return stored_events.groupBy("generated_session_id").agg(start)


def count_weekly_sessions(stored_events: DataFrame) -> DataFrame:
    """Count sessions by the week in which they start.

    Counts session ids rather than boundary flags, because a reload may have overwritten the day
    partition that held a session's first row.
    """
    return (
        get_session_starts(stored_events)
        .groupBy(week_start("session_start_time_kst").alias(WEEK))
        .agg(F.count("generated_session_id").alias("wau_by_generated_session_id"))
    )


def join_weekly_counts(user_counts: DataFrame, session_counts: DataFrame) -> DataFrame:
    """Full outer join the weekly user and session counts, filling missing counts with 0."""
    return user_counts.join(session_counts, WEEK, "full").fillna(0)


def weekly_report(stored_events: DataFrame) -> DataFrame:
    """Count weekly users and sessions from the session table."""
    return join_weekly_counts(
        count_weekly_users(stored_events), count_weekly_sessions(stored_events)
    )


def weekly_activity(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Build the weekly report from events with `event_second`, in one scan without shuffling them."""
    return weekly_activity_from_slots(build_session_slots(events, rule), rule)


def weekly_activity_from_slots(
    slots: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count weekly users and sessions from slots that already have session numbers."""
    slots_with_week = slots.withColumn(WEEK, local_week("first_second", rule.zone))
    return _count_users_and_session_starts(slots_with_week, WEEK).toDF(
        WEEK, "wau_by_user_id", "wau_by_generated_session_id"
    )


def weekly_activity_by_zone(
    events: DataFrame, zones: Sequence[str], rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count weekly users and sessions in each time zone. Events are sessionized only once."""
    zone_weeks = [
        F.struct(
            F.lit(zone).alias("zone_name"),
            local_week("first_second", zone).alias("week_start"),
        )
        for zone in dict.fromkeys(zones)
    ]
    slots = build_session_slots(events, rule).select(
        "user_id", "opens_session", F.inline(F.array(zone_weeks))
    )
    return _count_users_and_session_starts(slots, "zone_name", "week_start")


def user_week_activity(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count events and active days per user and week. A weekday bitmask avoids a distinct count."""
    weekday_bit = F.call_function("shiftleft", F.lit(1), F.weekday("day"))
    return (
        events.withColumn("day", local_date("event_second", rule.zone))
        .groupBy(week_start("day").alias(WEEK), "user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.bit_count(F.bit_or(weekday_bit)).cast("long").alias("active_days"),
        )
    )


def _count_users_and_session_starts(slots: DataFrame, *keys: str) -> DataFrame:
    return (
        slots.groupBy("user_id", *keys)
        .agg(F.count_if("opens_session").alias("sessions_started"))
        .groupBy(*keys)
        .agg(F.count("user_id").alias("active_users"), *sum_columns("sessions_started"))
    )
