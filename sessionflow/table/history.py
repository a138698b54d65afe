"""Summaries of older partitions that let incremental jobs avoid a full table scan.

To continue a user's sessions, a job needs only their latest stored event, which may be in any
partition. A summary is a snapshot of that event for every user as of the start of a given day. A
run that modifies an earlier partition invalidates the summary by moving it into the run's backup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.runtime import Scratch
from sessionflow.schema import SESSION_SCHEMA
from sessionflow.table.session_table import SessionTable

HISTORY_DIR = "_history"
_SESSION_KEY_COLUMNS = ("session_seq", "session_start_time_kst")
HISTORY_SCHEMA = StructType(
    [SESSION_SCHEMA[n] for n in ("user_id", "event_time_utc", *_SESSION_KEY_COLUMNS)]
)


def get_latest_user_events(events_df: DataFrame) -> DataFrame:
    """Return the timestamp and session key of each user's latest event."""
    return events_df.groupBy("user_id").agg(
        F.max("event_time_utc").alias("event_time_utc"),
        *(
            F.max_by(name, "event_time_utc").alias(name)
            for name in _SESSION_KEY_COLUMNS
        ),
    )


def read_history_before(table: SessionTable, day: str) -> DataFrame:
    """Read events from before `day`, including at least each user's latest one.

    Combines the latest applicable summary with the partitions since. Once there are at least
    `table.summary_days` such partitions, they are first rolled up into a new summary.
    """
    summary_day = max(
        (name for name in list_summary_days(table) if name <= day), default=""
    )
    recent_days = [
        partition for partition in table.partitions() if summary_day <= partition < day
    ]
    events_df = table.read(recent_days).select(HISTORY_SCHEMA.names)
    if summary_day:
        events_df = events_df.union(_read_summary(table, summary_day))
    if len(recent_days) < table.summary_days:
        return events_df
    with Scratch(table.spark, "summary", f"{table.path}/_staging") as staging:
        get_latest_user_events(events_df).write.parquet(f"{staging.path}/{day}")
        table.files.move(f"{staging.path}/{day}", _folder(table, day))
    return _read_summary(table, day)


def list_summary_days(table: SessionTable) -> list[str]:
    """List the dates that have a start-of-day summary."""
    return table.files.names(f"{table.path}/{HISTORY_DIR}")


def invalidate_summaries(
    table: SessionTable, changed_day: str, backup_path: str
) -> None:
    """Move the summaries that cover `changed_day` to a new directory under `backup_path`."""
    archive_dir = f"{backup_path}/{HISTORY_DIR}/{len(table.files.names(f'{backup_path}/{HISTORY_DIR}'))}"
    for day in list_summary_days(table):
        if day > changed_day:
            table.files.move(_folder(table, day), f"{archive_dir}/{day}")


def _folder(table: SessionTable, day: str) -> str:
    return f"{table.path}/{HISTORY_DIR}/{day}"


def _read_summary(table: SessionTable, day: str) -> DataFrame:
    return table.spark.read.schema(HISTORY_SCHEMA).parquet(_folder(table, day))
