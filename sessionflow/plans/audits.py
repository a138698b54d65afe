"""Data quality audits of the exports, and impact analysis of different load strategies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.timing import with_local_time_columns, timed
from sessionflow.plans.inputs import RELOAD, SHOP, shop_events
from sessionflow.reports import checks, previews, quality, reloads
from sessionflow.reports.weekly import WEEK
from sessionflow.runtime import new_work_path
from sessionflow.schema import DAY
from sessionflow.sources.datasets import read_dataset
from sessionflow.sources.event_csv import quarantine_lines

log = logging.getLogger(__name__)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine, with a reason, CSV lines that a permissive read corrupts or that fail a load."""
    archive = read_dataset(spark, data_dir, "event_csv_lines")
    result = quarantine_lines(archive, new_work_path(spark, "faulty-lines"))
    log.info("%d faulty and %d sound lines", result.faulty_lines, result.sound_lines)
    return result.quarantined


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null timestamps, invalid timestamps and null user ids in the main export."""
    return quality.null_key_audit(read_dataset(spark, data_dir, SHOP))


def localize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's UTC time, local time, day key and week; null for an invalid timestamp."""
    return with_local_time_columns(read_dataset(spark, data_dir, SHOP)).select(
        "user_id", "event_time", "event_time_utc", "event_time_kst", DAY, WEEK
    )


def stage_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the raw schema and preview a few rows after each early stage of a load."""
    raw = read_dataset(spark, data_dir, SHOP)
    log.info("raw schema:\n%s", raw.schema.treeString())
    return previews.stage_previews(raw)


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the duplicates that a load keeps and sort key ties between distinct rows."""
    return quality.duplicate_audit(shop_events(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missing, low or high volume relative to the median of the previous 7 days."""
    return quality.volume_anomalies(shop_events(spark, data_dir))


def touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, in order, the local day partitions that the second export would overwrite or create."""
    return checks.get_affected_days(
        timed(read_dataset(spark, data_dir, RELOAD))
    ).orderBy(DAY)


def reload_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the second export would add to or drop from published partitions."""
    reload_events = timed(read_dataset(spark, data_dir, RELOAD))
    return reloads.diff_event_counts(shop_events(spark, data_dir), reload_events)


def late_event_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new ids of sessions that late feed events merge, extend or renumber."""
    messages = read_dataset(spark, data_dir, "feed_events")
    late_events = (
        timed(messages).select("message_id", "user_id", "event_second").distinct()
    )
    return reloads.find_session_changes(shop_events(spark, data_dir), late_events)


def split_load_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lost rows, lost users and split sessions if each UTC month were loaded alone."""
    return reloads.compute_split_load_losses(shop_events(spark, data_dir))
