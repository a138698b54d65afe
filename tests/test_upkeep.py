"""Tests that merge, append, repair and compaction are idempotent and rewrite only affected data."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sessionflow import SessionTable, load_events, runtime, sessionize
from sessionflow.reports.weekly import weekly_report
from sessionflow.table.backup import Backup, revert
from sessionflow.table.compact import compact, get_daily_file_stats
from sessionflow.table.errors import OutOfOrderError
from sessionflow.table.history import read_history_before, list_summary_days
from sessionflow.table.incremental import append_month, merge_messages, repair_sessions
from sessionflow.table.quarantine import read_quarantine
from sessionflow.table.runs import RunLog
from sessionflow.table.weekly_report import refresh_report, open_report_table
from tests.support import (
    assert_same_rows,
    at,
    copy_table,
    list_data_files,
    event,
    make_feed_df,
    make_message,
    make_raw_events_df,
    collect_sorted_rows,
    make_timestamped_events_df,
)

STORED = [
    event(1, "2024-01-01 01:00:00 UTC"),
    event(1, "2024-01-02 01:00:00 UTC"),
    event(1, "2024-01-02 01:08:00 UTC"),
    *[event(2, "2024-01-03 01:00:00 UTC")] * 2,
    *[event(1, "2024-01-04 01:00:00 UTC")] * 6,
]
# PRECEDING only moves a session's start. EXTENDING also changes the gap before the user's next
# event, two days later. BRIDGING merges two sessions, which renumbers all later ones.
PRECEDING, EXTENDING, BRIDGING = (
    event(1, f"2024-01-02 01:0{n}:00 UTC") for n in (7, 9, 4)
)


def assert_matches_full_load(table, rows):
    assert_same_rows(
        table.read(), sessionize(make_timestamped_events_df(table.spark, rows))
    )


def fail(*_):
    raise OSError("storage is unavailable")


@pytest.fixture(scope="module")
def one_row_per_file(spark, tmp_path_factory):
    table = SessionTable(spark, str(tmp_path_factory.mktemp("stored") / "sessions"))
    with runtime.settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        load_events(table, make_raw_events_df(spark, STORED))
    return table


@pytest.fixture
def stored(one_row_per_file, tmp_path):
    return copy_table(one_row_per_file, tmp_path / "stored")


@pytest.mark.parametrize(
    ("late", "days"),
    [
        (PRECEDING, ["2024-01-02"]),
        (EXTENDING, ["2024-01-02", "2024-01-04"]),
        (BRIDGING, ["2024-01-02", "2024-01-04"]),
    ],
)
def test_merge_rewrites_only_changed_partitions(spark, stored, late, days):
    files_before = list_data_files(stored)
    messages_df = make_feed_df(spark, [make_message(1, late)] * 2)
    assert merge_messages(stored, messages_df, "late").days == days
    assert [
        day
        for day, files in list_data_files(stored).items()
        if files != files_before[day]
    ] == days
    assert merge_messages(stored, messages_df, "again") is None
    assert_matches_full_load(stored, [*STORED, late])


def test_merge_of_new_users_writes_and_backs_up_each_row_once(spark, table):
    def count_parquet_rows(pattern):
        return sum(
            pq.read_metadata(path).num_rows for path in Path(table.path).glob(pattern)
        )

    rows = [event(user_id, "2024-01-01 01:00:00 UTC") for user_id in range(400)]
    files = set()
    for batch_end in range(100, 401, 100):
        batch = [
            make_message(row["user_id"], row)
            for row in rows[batch_end - 100 : batch_end]
        ]
        merge_messages(table, make_feed_df(spark, batch))
        assert files < (files := list_data_files(table)["2024-01-01"])
        assert count_parquet_rows("event_date_kst=*/*.parquet") == batch_end
        assert count_parquet_rows("_backup/**/*.parquet") == batch_end - 100
    assert_matches_full_load(table, rows)


def test_revert_removes_appended_rows_after_their_files_are_compacted(spark, stored):
    rows_before = collect_sorted_rows(stored.read())
    new_events = [event(3, f"2024-01-0{n} 02:00:00 UTC") for n in (3, 5)]
    messages = [make_message(i, row) for i, row in enumerate([*new_events, PRECEDING])]
    merge_messages(stored, make_feed_df(spark, messages), "merged")
    assert_matches_full_load(stored, [*STORED, *new_events, PRECEDING])
    revert(stored, compact(stored).run_id)
    revert(stored, "merged")
    assert collect_sorted_rows(stored.read()) == rows_before


def test_merge_deduplicates_redelivered_messages_after_compaction(spark, stored):
    merge_messages(stored, make_feed_df(spark, [make_message(1, BRIDGING)]))
    compact(stored)
    merge_messages(
        stored,
        make_feed_df(spark, [make_message(1, BRIDGING), make_message(2, BRIDGING)]),
    )
    assert_matches_full_load(stored, [*STORED, BRIDGING, BRIDGING])


def test_merge_retry_uses_original_partitions_after_failed_rollback(
    spark, stored, monkeypatch
):
    new_user_event = event(3, "2024-01-03 02:00:00 UTC")
    messages_df = make_feed_df(
        spark, [make_message(1, BRIDGING), make_message(2, new_user_event)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RunLog, "write", fail)
        patch.setattr(Backup, "restore", fail)
        merge_messages(stored, messages_df, "late")
    assert merge_messages(stored, messages_df, "late") == stored.runs.find("late")
    assert_matches_full_load(stored, [*STORED, BRIDGING, new_user_event])


def test_history_uses_summary_until_a_summarized_partition_changes(spark, stored):
    stored, merged_events = replace(stored, summary_days=3), []

    def merge_and_list_summaries(row):
        merged_events.append(row)
        merge_messages(
            stored,
            make_feed_df(spark, [make_message(len(merged_events), row)]),
            f"m{len(merged_events)}",
        )
        assert_matches_full_load(stored, STORED + merged_events)
        return list_summary_days(stored)

    assert merge_and_list_summaries(event(2, "2024-01-05 01:00:00 UTC")) == [
        "2024-01-05"
    ]
    input_dirs = {
        Path(path).parent.name
        for path in read_history_before(stored, "2024-01-06").inputFiles()
    }
    assert input_dirs == {"2024-01-05", "event_date_kst=2024-01-05"}
    assert merge_and_list_summaries(BRIDGING) == []
    assert merge_and_list_summaries(event(1, "2024-01-06 01:00:00 UTC")) == [
        "2024-01-06"
    ]


def test_revert_invalidates_summaries_created_since_reverted_run(spark, stored):
    stored = replace(stored, summary_days=1)
    load_events(
        stored,
        make_raw_events_df(spark, [event(3, "2024-01-03 01:00:00 UTC")]),
        "wrong",
    )
    assert collect_sorted_rows(
        read_history_before(stored, "2024-02-01").select("user_id")
    ) == [(1,), (3,)]
    revert(stored, "wrong")
    assert collect_sorted_rows(
        read_history_before(stored, "2024-02-01").select("user_id")
    ) == [(1,), (2,)]


def test_append_month_enforces_order_and_is_idempotent_for_latest_month(spark, table):
    january = [
        event(user_id, at("2024-01-31 23:50:00", s))
        for user_id in (None, 1)
        for s in (0, 599)
    ]
    february = [
        event(user_id, at("2024-02-01 00:00:00", s))
        for user_id in (None, 2)
        for s in (0, 300)
    ]
    append_month(table, make_raw_events_df(spark, january), date(2024, 1, 1), "january")
    for _ in range(2):
        append_month(
            table,
            make_raw_events_df(spark, february + january[:1]),
            date(2024, 2, 1),
            "february",
        )
        assert_matches_full_load(table, january + february)
    assert read_quarantine(table, "february").count() == 1
    with pytest.raises(OutOfOrderError):
        append_month(
            table, make_raw_events_df(spark, january), date(2024, 1, 1), "january"
        )


def test_repair_renumbers_sessions_across_separate_loads(spark, stored):
    later_events = [
        event(1, "2024-01-05 01:00:00 UTC"),
        event(3, "2024-01-06 01:00:00 UTC"),
    ]
    load_events(stored, make_raw_events_df(spark, later_events))
    assert repair_sessions(stored, "2024-01-05").days == ["2024-01-05"]
    assert_matches_full_load(stored, STORED + later_events)
    assert repair_sessions(stored) is None


def test_repair_writes_full_rows_only_to_changed_partitions(spark, stored, monkeypatch):
    user_ids = (1, None)
    midnight = "2024-01-05 15:00:00"
    before_midnight = [event(user_id, at(midnight, -120)) for user_id in user_ids]
    after_midnight = [
        event(user_id, at(midnight, offset))
        for user_id in user_ids
        for offset in (0, 0, 20, 900)
    ]
    after_midnight.append(event(3, "2024-01-07 01:00:00 UTC"))
    for batch in (before_midnight, after_midnight):
        load_events(stored, make_raw_events_df(spark, batch))
    original_save = runtime.Scratch.save
    scratch_columns = set()

    def save_and_record_columns(scratch, df):
        scratch_columns.update(df.columns)
        return original_save(scratch, df)

    monkeypatch.setattr(runtime.Scratch, "save", save_and_record_columns)
    assert repair_sessions(stored).days == ["2024-01-05", "2024-01-06"]
    assert "user_session" not in scratch_columns
    assert_matches_full_load(stored, STORED + before_midnight + after_midnight)


def test_compaction_preserves_rows_and_skips_already_compact_partitions(stored):
    rows_before = collect_sorted_rows(stored.read())
    files_before = list_data_files(stored)
    assert compact(stored).days == ["2024-01-02", "2024-01-03", "2024-01-04"]
    assert collect_sorted_rows(stored.read()) == rows_before
    assert list_data_files(stored)["2024-01-01"] == files_before["2024-01-01"]
    assert {len(files) for files in list_data_files(stored).values()} == {1}
    assert compact(stored) is None


def test_compaction_keeps_single_file_with_multiple_row_groups_and_splits(spark, table):
    events_df = make_raw_events_df(
        spark, (event(user_id, "2024-01-01 01:00:00 UTC") for user_id in range(5_000))
    )
    small_split_conf = {
        "parquet.block.size": 8192,
        "spark.sql.files.maxPartitionBytes": 32768,
    }
    with runtime.settings(spark, small_split_conf):
        load_events(replace(table, rows_per_file=2_000), events_df)
        compact(table)
        assert compact(table) is None
    (file,) = Path(table.folder("2024-01-01")).glob("*.parquet")
    assert pq.read_metadata(file).num_row_groups > 3 and file.stat().st_size > 3 * 32768


def test_compaction_splits_partition_larger_than_target_file_size(stored):
    max_partition_bytes = max(
        stats.byte_count for stats in get_daily_file_stats(stored).collect()
    )
    compact(stored, target_file_bytes=max_partition_bytes // 2 + 1)
    assert len(list_data_files(stored)["2024-01-04"]) == 2


def test_failed_compaction_leaves_rows_unchanged(stored, monkeypatch):
    rows_before = collect_sorted_rows(stored.read())
    monkeypatch.setattr(RunLog, "write", fail)
    with pytest.raises(OSError):
        compact(stored)
    assert collect_sorted_rows(stored.read()) == rows_before


def test_refresh_recomputes_start_week_of_deleted_session(spark, table, tmp_path):
    report = open_report_table(spark, str(tmp_path / "report"))

    def load_and_refresh(*rows):
        weeks = refresh_report(
            report, table, load_events(table, make_raw_events_df(spark, rows))
        )
        expected_df = weekly_report(table.read())
        assert_same_rows(report.read().select(expected_df.columns), expected_df)
        return [week.day for week in weeks]

    sunday_night = [event(1, at("2024-01-07 14:58:00", offset)) for offset in (0, 240)]
    assert load_and_refresh(*sunday_night, event(1, "2024-01-22 01:00:00")) == [
        1,
        8,
        22,
    ]
    last_week_files = list_data_files(report)["2024-01-22"]
    assert load_and_refresh(event(2, "2024-01-07 01:00:00")) == [1]
    assert load_and_refresh(event(2, "2024-01-08 01:00:00")) == [1, 8]
    assert list_data_files(report)["2024-01-22"] == last_week_files


def test_refresh_after_revert_restores_previous_report(spark, stored, tmp_path):
    report = open_report_table(spark, str(tmp_path / "report"))
    refresh_report(report, stored, stored.runs.latest())
    rows_before = collect_sorted_rows(report.read())
    bad_events_df = make_raw_events_df(
        spark, [event(7, f"2024-01-{day} 01:00:00 UTC") for day in ("02", "20")]
    )
    refresh_report(report, stored, load_events(stored, bad_events_df, "wrong"))
    assert len(collect_sorted_rows(report.read())) == 2
    refresh_report(report, stored, revert(stored, "wrong"))
    assert collect_sorted_rows(report.read()) == rows_before
