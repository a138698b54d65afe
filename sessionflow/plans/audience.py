"""User activity and retention reports on the main export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.timing import timed
from sessionflow.plans.inputs import shop_events
from sessionflow.reports import audience
from sessionflow.runtime import materialize
from sessionflow.schema import EVENT_COLUMNS


def activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users, buyers, sessions and revenue by local day, week and month."""
    return audience.activity_by_period(shop_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling 7-day and rolling 28-day active users, with stickiness."""
    return audience.rolling_active_users(shop_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of users first seen in the same week."""
    return audience.retention_cohorts(shop_events(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active users into new, retained, returning and lapsed."""
    return audience.growth_accounting(shop_events(spark, data_dir))


def hour_of_week_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, purchases, users and session starts by local weekday and hour."""
    return audience.hour_of_week_traffic(shop_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with recency, sessions, time spent, revenue and top category."""
    return audience.user_profiles(shop_events(spark, data_dir))


def sample_user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users, and return per-user counts."""
    sample = audience.sample_users(shop_events(spark, data_dir)).select(*EVENT_COLUMNS)
    totals = audience.user_totals(timed(materialize(sample, "user-sample")))
    return totals.select("user_id", "event_count", "session_count")
