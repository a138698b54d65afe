"""Weekly active users and weekly sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.timing import timed_log
from sessionflow.plans.inputs import (
    prepare_csv_exports,
    create_session_table,
    unique_table_name,
    shop_events,
    create_shop_table,
)
from sessionflow.reports import weekly
from sessionflow.sources.datasets import read_dataset
from sessionflow.table.load import load_and_report

REPORTING_ZONES = ("Asia/Seoul", "UTC", "America/New_York")


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly users and sessions from the main export without publishing a table."""
    return weekly.weekly_activity(shop_events(spark, data_dir)).orderBy(weekly.WEEK)


def wau_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per week in the published table."""
    return weekly.count_weekly_users(create_shop_table(spark, data_dir).read()).orderBy(
        weekly.WEEK
    )


def stored_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published session ids and start times used for the weekly session count."""
    return weekly.get_session_starts(create_shop_table(spark, data_dir).read())


def wau_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by start week in the published table."""
    return weekly.count_weekly_sessions(
        create_shop_table(spark, data_dir).read()
    ).orderBy(weekly.WEEK)


def csv_to_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into a registered session table and report weekly users and sessions."""
    table = create_session_table(spark)
    return load_and_report(
        table, [prepare_csv_exports(spark, data_dir)], unique_table_name(table)
    )


def weekly_activity_other_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly users and sessions for a log with a different schema and native timestamps."""
    events = timed_log(read_dataset(spark, data_dir, "events"), "user_id", "ts")
    return weekly.weekly_activity(events).orderBy(weekly.WEEK)


def wau_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly users and sessions in the Seoul, UTC and New York time zones."""
    return weekly.weekly_activity_by_zone(shop_events(spark, data_dir), REPORTING_ZONES)


def user_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and active days per user for each week in which they were active."""
    return weekly.user_week_activity(shop_events(spark, data_dir))
