"""Test the content and timing of streaming query output across micro-batches."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sessionflow import runtime
from sessionflow.schema import FEED_SCHEMA
from sessionflow.sources.event_csv import stream_event_csv
from sessionflow.streaming import upserts, windows
from sessionflow.streaming.feed import close_feed, read_feed
from sessionflow.streaming.ingest import (
    read_ingested_events,
    read_quarantined_rows,
    start_ingest,
)
from sessionflow.streaming.replay import NUM_DELIVERIES, Replay
from sessionflow.streaming.sinks import start_append
from sessionflow.streaming.triage import ClassifiedMessageStore
from sessionflow.streaming.upserts import LiveWeeklyReport, ReloadTracker
from tests.support import (
    make_arrow_table,
    at,
    event,
    make_feed_df,
    make_df,
    make_message,
    collect_sorted_rows,
)

NOON = "2024-01-03 03:00:00"


def finish(query):
    try:
        query.processAllAvailable()
        return query.recentProgress
    finally:
        query.stop()


class StreamHarness:
    """Run a file-source streaming query, restarting it from its checkpoint for each delivery."""

    def __init__(self, spark, folder, transform):
        self.spark = spark
        self.folder = folder
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.triage = ClassifiedMessageStore(spark, str(folder / "messages"))
        self.rows = transform(self.triage.on_time_events())
        self.progress = []

    def deliver(self, *messages):
        if messages:
            file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(messages, FEED_SCHEMA), self.inbox / file_name
            )
        output_path = str(self.folder / "output")
        with runtime.settings(self.spark, {"spark.sql.shuffle.partitions": 2}):
            feed_df = read_feed(self.spark, str(self.inbox))
            finish(self.triage.start(feed_df, str(self.folder / "judging")))
            self.progress += finish(
                start_append(self.rows, output_path, str(self.folder / "state"))
            )
        return self.spark.read.parquet(output_path)

    def close(self):
        close_feed(self.spark, str(self.inbox))
        return self.deliver()


def make_heartbeat(offset_seconds):
    return {"received_at": datetime.fromisoformat(at(NOON, offset_seconds)[:19])}


def test_session_is_emitted_once_no_on_time_event_can_extend_it(spark, tmp_path):
    def collect_sessions(df):
        return collect_sorted_rows(df.select("user_id", "event_count"))

    stream = StreamHarness(spark, tmp_path, windows.closed_sessions)
    first = make_message(1, event(1, at(NOON)))
    future_dated = make_message(2, event(2, at(NOON, 86_400)), delay_seconds=-86_000)
    assert (
        collect_sessions(stream.deliver(first, future_dated, make_heartbeat(899))) == []
    )

    at_lateness_limit = make_message(3, event(1, at(NOON, 299)), delay_seconds=600)
    next_session = make_message(4, event(1, at(NOON, 599)), delay_seconds=600)
    assert collect_sessions(
        stream.deliver(first, at_lateness_limit, next_session, make_heartbeat(1300))
    ) == [(1, 2)]
    stream.deliver(first)
    assert collect_sessions(stream.close()) == [(1, 1), (1, 2), (2, 1)]


def test_late_and_invalid_messages_are_quarantined_once(spark, tmp_path):
    on_time = make_message(1, event(1, at(NOON)), delay_seconds=600)
    late = make_message(2, event(1, at(NOON)), delay_seconds=600.000001)
    invalid = {**on_time, "message_id": 3, "event_time": "noon"}
    store = ClassifiedMessageStore(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        store.add(
            make_feed_df(spark, [on_time, late, late, invalid, make_heartbeat(700)]),
            batch_id,
        )
    quarantined_df = store.set_aside().select("message_id", "reason")
    assert collect_sorted_rows(quarantined_df) == [(2, "late"), (3, "invalid_time")]


def test_out_of_order_file_routes_each_message_to_exactly_one_output(spark, tmp_path):
    offsets_by_id = {1: 0, 2: 5000, 3: 10, 4: 4400, 5: 4401}
    first, newer, *out_of_order = (
        make_message(n, event(n, at(NOON, offset)))
        for n, offset in offsets_by_id.items()
    )
    stream = StreamHarness(spark, tmp_path, windows.closed_sessions)
    stream.deliver(first, newer)
    stream.deliver(first, *out_of_order)
    assert collect_sorted_rows(stream.close().select("user_id", "event_count")) == [
        (1, 1),
        (2, 1),
        (5, 1),
    ]
    quarantined_df = stream.triage.set_aside().select("message_id", "reason")
    assert collect_sorted_rows(quarantined_df) == [(3, "overtaken"), (4, "overtaken")]


@pytest.mark.parametrize("flood", [500, 1000])
def test_purchases_are_deduplicated_per_second_before_join(spark, tmp_path, flood):
    rows = [
        event(1, at(NOON, n % 5), event_type, product_id=1)
        for event_type in ("cart", "purchase")
        for n in range(flood)
    ]
    abandoned_cart = make_message(-1, event(1, at(NOON, 5), "cart", product_id=1))
    stream = StreamHarness(spark, tmp_path, windows.cart_timeouts)
    alerts_df = stream.deliver(
        *(make_message(*row) for row in enumerate(rows)),
        abandoned_cart,
        make_heartbeat(9000),
    )
    assert collect_sorted_rows(alerts_df.select("message_id")) == [(-1,)]
    (join_state,) = (
        op for op in stream.progress[0].stateOperators if "Join" in op.operatorName
    )
    assert join_state.numRowsUpdated == flood + 1 + 5 * windows.CART_SALTS


def test_ingest_reads_batch_once_and_writes_one_file_per_day(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    input_dir.mkdir()
    lines = ["header", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "soon"]
    for file_index in range(6):
        (input_dir / f"{file_index}.csv").write_text("\n".join(lines))
    progress = finish(
        start_ingest(
            stream_event_csv(spark, str(input_dir)), table_path, f"{table_path}-state"
        )
    )
    assert sum(batch.numInputRows for batch in progress) == 18
    assert read_ingested_events(spark, table_path).count() == 12
    assert read_quarantined_rows(spark, table_path).count() == 6
    assert len(list(tmp_path.glob("table/*/*/*.parquet"))) == 3


def test_replay_groups_archived_files_into_fixed_number_of_batches(spark, tmp_path):
    lines = [
        (f"{user_id}.csv", 2, f"{at(NOON, user_id)},view,,,,,,{user_id},")
        for user_id in range(10)
    ]
    lines.append(("0.csv", 3, "soon"))
    archive_df = make_df(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    replay = Replay.of_csv_archive(archive_df)
    table_path = str(tmp_path / "table")

    def start_queries():
        return [
            start_ingest(
                stream_event_csv(spark, replay.inbox), table_path, replay.checkpoint
            )
        ]

    replay.run(start_queries)
    assert len(list(Path(replay.checkpoint).glob("commits/[0-9]*"))) == NUM_DELIVERIES
    assert collect_sorted_rows(
        read_ingested_events(spark, table_path).select("user_id")
    ) == [(n,) for n in range(10)]
    assert read_quarantined_rows(spark, table_path).count() == 1


def test_cart_alert_is_emitted_once_no_on_time_purchase_can_match(spark, tmp_path):
    def make_product_message(
        message_id, event_type, product_id, offset_seconds, delay=1
    ):
        row = event(1, at(NOON, offset_seconds), event_type, product_id=product_id)
        return make_message(message_id, row, delay)

    stream = StreamHarness(spark, tmp_path, windows.cart_timeouts)
    stream.deliver(make_product_message(10, "purchase", 1, 0))
    carts = [
        make_product_message(product_id, "cart", product_id, 0, delay=500)
        for product_id in (1, 2, 3)
    ]
    assert stream.deliver(*carts, make_heartbeat(2400)).count() == 0
    at_timeout = make_product_message(11, "purchase", 2, 1800, 600)
    after_timeout = make_product_message(12, "purchase", 3, 1801, 600)
    alerts_df = stream.deliver(at_timeout, after_timeout, make_heartbeat(2500))
    assert collect_sorted_rows(alerts_df.select("message_id")) == [(3,)]


def test_late_sunday_event_moves_session_to_previous_week(spark, tmp_path):
    live_report = LiveWeeklyReport(spark, str(tmp_path))

    def process_batch(batch_id, *offsets):
        messages = (
            make_message(offset, event(1, at("2024-01-07 15:00:00", offset)))
            for offset in offsets
        )
        live_report.add(make_feed_df(spark, messages), batch_id)
        return {
            week: (users, sessions)
            for users, sessions, week in collect_sorted_rows(live_report.report.read())
        }

    assert process_batch(0) == {}
    assert process_batch(1, 100, 600) == {date(2024, 1, 8): (1, 2)}
    assert (
        process_batch(2, 350)
        == process_batch(2, 350)
        == process_batch(3, 350)
        == {date(2024, 1, 8): (1, 1)}
    )
    assert (
        process_batch(4, -199)
        == process_batch(5, 700)
        == {date(2024, 1, 1): (1, 1), date(2024, 1, 8): (1, 0)}
    )


def test_batch_recomputes_only_affected_users(spark, tmp_path, monkeypatch):
    live_report = LiveWeeklyReport(spark, str(tmp_path))
    recomputed_users = set()
    original_number_sessions = upserts.number_sessions

    def number_sessions_spy(slots, rule):
        recomputed_users.update(row.user_id for row in slots.collect())
        return original_number_sessions(slots, rule)

    live_report.add(
        make_feed_df(
            spark, (make_message(n, event(n or None, at(NOON))) for n in range(50))
        ),
        0,
    )
    monkeypatch.setattr(upserts, "number_sessions", number_sessions_spy)
    live_report.add(
        make_feed_df(
            spark, (make_message(n, event(n or None, at(NOON, 9))) for n in (0, 7, 99))
        ),
        1,
    )
    assert recomputed_users == {None, 7, 99}
    assert collect_sorted_rows(live_report.report.read()) == [
        (50, 51, date(2024, 1, 1))
    ]


@pytest.mark.parametrize("repeats", [1, 2])
def test_reload_tracker_deduplicates_late_messages(spark, tmp_path, repeats):
    tracker = ReloadTracker(spark, str(tmp_path))
    before_midnight = "2024-01-03 14:59:00"
    messages = [
        make_message(1, event(1, before_midnight), delay_seconds=59.9),
        make_message(2, event(1, before_midnight), delay_seconds=60),
        make_message(3, event(None, before_midnight), delay_seconds=90.9),
    ]
    for _ in range(repeats):
        tracker.add(make_feed_df(spark, messages * 2))
    assert collect_sorted_rows(tracker.days.read()) == [(2, 1, 90, "2024-01-03")]
    assert collect_sorted_rows(
        tracker.events.read(["2024-01-03"]).select("message_id")
    ) == [(2,), (3,)]
