"""Sessionization and session metric plans over the main export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.sessionize import sessionize
from sessionflow.plans.inputs import shop_events
from sessionflow.reports import previews, sessions
from sessionflow.schema import DAY


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the gap, boundary flag, session number, session start and session id to each event."""
    return sessionize(shop_events(spark, data_dir)).drop("event_time_utc", DAY)


def first_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 events by user and time, with their date and session id."""
    first_events = previews.sessionize_first_events(
        shop_events(spark, data_dir), previews.PREVIEW_EVENT_LIMIT
    )
    return previews.get_first_events(first_events)


def session_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 events by user and time, with their gaps and session boundary flags."""
    first_events = previews.sessionize_first_events(
        shop_events(spark, data_dir), previews.TRACE_EVENT_LIMIT
    )
    return previews.session_trace(first_events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its start, end, event count, products and purchases."""
    return sessions.session_summary(shop_events(spark, data_dir))


def weekly_session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly bounce rate, conversion rate, session depth and exact duration percentiles."""
    return sessions.weekly_engagement(shop_events(spark, data_dir))


def automated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely bot sessions: at least 50 events with a mean gap under 15 seconds."""
    return sessions.automated_sessions(shop_events(spark, data_dir))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly session counts and lengths across inactivity timeouts of 1 to 60 minutes."""
    return sessions.gap_sensitivity(shop_events(spark, data_dir))


def boundary_crossing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile started and active session counts per day and week."""
    return sessions.boundary_crossings(shop_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent session count and the time it occurred."""
    return sessions.peak_concurrency(shop_events(spark, data_dir))


def source_session_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly agreement between gap-based sessions and source session tokens."""
    return sessions.source_token_agreement(shop_events(spark, data_dir))
