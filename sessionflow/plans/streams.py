"""The streaming jobs, run to the end of recorded input in several batches, with one restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionflow.plans.inputs import create_session_table
from sessionflow.runtime import new_work_path
from sessionflow.schema import DAY
from sessionflow.sources.datasets import read_dataset
from sessionflow.sources.event_csv import stream_event_csv
from sessionflow.streaming import windows
from sessionflow.streaming.feed import read_feed
from sessionflow.streaming.ingest import read_ingested_events, start_ingest
from sessionflow.streaming.replay import Replay
from sessionflow.streaming.sinks import start_append
from sessionflow.streaming.triage import ClassifiedMessageStore
from sessionflow.streaming.upserts import (
    LiveWeeklyReport,
    ReloadTracker,
    start_session_table,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick up the CSV exports in batches, and return the day-partitioned event table."""
    replay = Replay.of_csv_archive(read_dataset(spark, data_dir, "event_csv_lines"))
    table = new_work_path(spark, "ingest")

    def start() -> list[StreamingQuery]:
        return [
            start_ingest(
                stream_event_csv(spark, replay.inbox), table, replay.checkpoint
            )
        ]

    replay.run(start)
    return read_ingested_events(spark, table)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session of the feed, appended once. Late and invalid messages go to a side table."""
    return _append_from_feed(spark, data_dir, windows.closed_sessions)


def stream_sliding_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, events and purchases of the feed over the last hour, every 15 minutes."""
    return _append_from_feed(spark, data_dir, windows.sliding_activity)


def stream_cart_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each product of the feed that is carted and not bought within 30 minutes."""
    return _append_from_feed(spark, data_dir, windows.cart_timeouts)


def stream_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A session table kept current from the feed; each message with its final session id."""
    table = create_session_table(spark)
    _replay_feed(
        spark, data_dir, lambda feed, state: [start_session_table(feed, table, state)]
    )
    return table.read_stored().select(
        "message_id", "user_id", "event_time_kst", "generated_session_id", DAY
    )


def stream_wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users and sessions, upserted after each batch of the feed."""
    live = LiveWeeklyReport(spark, new_work_path(spark, "live-weekly"))
    _replay_feed(spark, data_dir, lambda feed, state: [live.start(feed, state)])
    return live.report.read().select(
        "week_start_kst", "wau_by_user_id", "wau_by_generated_session_id"
    )


def stream_days_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished days for which the feed brought more events, and which need loading again."""
    tracker = ReloadTracker(spark, new_work_path(spark, "reload-tracker"))
    _replay_feed(spark, data_dir, lambda feed, state: [tracker.start(feed, state)])
    return tracker.days.read().select(
        DAY, "late_events", "late_users", "max_delay_seconds"
    )


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str], Sequence[StreamingQuery]],
) -> None:
    """Play the recorded feed through the queries of `start(feed, checkpoint)`, in their order."""
    replay = Replay.of_feed(read_dataset(spark, data_dir, "feed_events"))
    replay.run(lambda: start(read_feed(spark, replay.inbox), replay.checkpoint))


def _append_from_feed(
    spark: SparkSession, data_dir: str, view: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append a stateful view of the on-time events to a table, and read that table."""
    work = new_work_path(spark, view.__name__)
    triage = ClassifiedMessageStore(spark, f"{work}/messages")
    rows = view(triage.on_time_events())

    def start(feed: DataFrame, checkpoint: str) -> list[StreamingQuery]:
        return [
            triage.start(feed, f"{checkpoint}/messages"),
            start_append(rows, f"{work}/rows", f"{checkpoint}/rows"),
        ]

    _replay_feed(spark, data_dir, start)
    return spark.read.schema(rows.schema.toDDL()).parquet(f"{work}/rows")
