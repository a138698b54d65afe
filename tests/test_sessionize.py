from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow import SessionRule, load_events, runtime, sessionize, timed, timed_log
from sessionflow.operators.timing import untimed
from sessionflow.reports.checks import count_rows_per_day
from sessionflow.reports.weekly import (
    weekly_activity,
    weekly_report,
    count_weekly_sessions,
)
from sessionflow.schema import EVENT_COLUMNS, SESSION_SCHEMA
from sessionflow.sources.datasets import read_dataset
from sessionflow.table.incremental import get_carryover_state
from sessionflow.table.quarantine import read_quarantine
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    make_raw_events_df,
    collect_sorted_rows,
    make_timestamped_events_df,
)

ORDER = (
    "event_time",
    "event_type",
    "product_id",
    "user_session",
    "category_id",
    "price",
)
SESSION_COLUMNS = (
    "gap_seconds",
    "is_new_session",
    "session_seq",
    "generated_session_id",
    "event_date_kst",
)


def reference_sessionize(rows, rule):
    """Sessionize each user's events sequentially in plain Python to get the expected rows."""

    def sort_key(row):
        return row["event_time"][:19], [
            (row.get(name) is not None, row.get(name)) for name in ORDER
        ]

    state_by_user, row_counts = {}, Counter()
    for row in sorted(rows, key=sort_key):
        utc_time = datetime.fromisoformat(row["event_time"][:19]).replace(tzinfo=UTC)
        local_time = utc_time.astimezone(ZoneInfo(rule.zone))
        user_id = row["user_id"]
        previous_time, session_seq, start_time = state_by_user.get(
            user_id, (None, 0, None)
        )
        gap = (
            None
            if previous_time is None
            else int((utc_time - previous_time).total_seconds())
        )
        is_new = gap is None or gap >= rule.gap_seconds
        session_seq, start_time = (
            (session_seq + 1, local_time) if is_new else (session_seq, start_time)
        )
        state_by_user[user_id] = (utc_time, session_seq, start_time)
        session_id = f"{'' if user_id is None else f'{user_id}_'}{start_time:%Y%m%d%H%M%S}_{session_seq:06d}"
        event_values = [row.get(name) for name in EVENT_COLUMNS]
        row_counts[
            (
                *event_values,
                gap,
                int(is_new),
                session_seq,
                session_id,
                str(local_time.date()),
            )
        ] += 1
    return row_counts


def test_new_session_starts_at_gap_of_300_seconds_but_not_299(spark):
    rows = [
        *(
            event(554748717, at("2019-10-01 00:00:00", offset))
            for offset in (0, 180, 540)
        ),
        *(
            event(512742880, at("2019-10-01 15:00:00", offset))
            for offset in (0, 299, 599)
        ),
        event(999999999, "2019-10-31 18:00:00 UTC"),
    ]
    sessions_df = sessionize(make_timestamped_events_df(spark, rows))
    assert sessions_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in SESSION_SCHEMA
    ]
    assert collect_sorted_rows(
        sessions_df.select("generated_session_id", "gap_seconds", "is_new_session")
    ) == [
        ("512742880_20191002000000_000001", None, 1),
        ("512742880_20191002000000_000001", 299, 0),
        ("512742880_20191002000959_000002", 300, 1),
        ("554748717_20191001090000_000001", None, 1),
        ("554748717_20191001090000_000001", 180, 0),
        ("554748717_20191001090900_000002", 360, 1),
        ("999999999_20191101030000_000001", None, 1),
    ]
    daily_row_counts = dict(collect_sorted_rows(count_rows_per_day(sessions_df)))
    assert daily_row_counts == {"2019-10-01": 3, "2019-10-02": 3, "2019-11-01": 1}
    assert collect_sorted_rows(weekly_report(sessions_df)) == [
        (date(2019, 9, 30), 2, 4),
        (date(2019, 10, 28), 1, 1),
    ]


def test_sessions_count_in_start_week_and_null_user_counts_only_toward_sessions(spark):
    rows = [
        event(1, "2024-01-07 14:58:00 UTC"),
        event(1, "2024-01-07 15:02:00 UTC"),
        event(None, "2024-01-03 03:00:00 UTC"),
    ]
    events_df = make_timestamped_events_df(spark, rows)
    assert collect_sorted_rows(count_weekly_sessions(sessionize(events_df))) == [
        (date(2024, 1, 1), 2)
    ]
    assert collect_sorted_rows(weekly_activity(events_df)) == [
        (date(2024, 1, 1), 1, 2),
        (date(2024, 1, 8), 1, 0),
    ]


# The timestamps span the repeated hour when daylight saving time ends in New York.
EVENTS = st.builds(
    event,
    user=st.sampled_from([None, 0, 1]),
    time=st.builds(
        lambda step, jitter, length: at("2024-11-03 05:30:00", 150 * step + jitter)[
            :length
        ],
        st.integers(0, 30),
        st.integers(-1, 1),
        st.sampled_from([19, 23]),
    ),
    event_type=st.sampled_from([None, "cart", "view"]),
    category_id=st.sampled_from([None, 1]),
    user_session=st.sampled_from([None, "a"]),
    price=st.sampled_from([None, 1.5]),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(EVENTS, min_size=40, max_size=80),
    gap=st.sampled_from([300, 149, 1, 1000]),
    zone=st.sampled_from(["Asia/Seoul", "America/New_York"]),
    crowded=st.sampled_from([2, 1, 10**6]),
)
def test_sessionize_matches_reference_implementation(spark, rows, gap, zone, crowded):
    rows = rows + rows[::3] * 4
    rule = SessionRule(gap, zone)
    sessions_df = sessionize(
        make_timestamped_events_df(spark, rows), rule, crowded_slot_events=crowded
    )
    assert Counter(
        collect_sorted_rows(sessions_df.select(*EVENT_COLUMNS, *SESSION_COLUMNS))
    ) == reference_sessionize(rows, rule)


def test_splitting_partitions_and_skewed_slots_preserves_loaded_rows(
    spark, table, awkward_data
):
    skewed_rows = [
        event(1, "2024-03-01 10:00:00", product_id=n % 40) for n in range(400)
    ]
    null_time_rows = [event(None, None)] * 200
    raw_df = read_dataset(spark, awkward_data, "shop_events").union(
        make_raw_events_df(spark, skewed_rows + null_time_rows)
    )
    load_events(replace(table, rows_per_file=50), raw_df, "small_files")
    assert_same_rows(table.read(), sessionize(timed(raw_df)))
    assert_same_rows(
        read_quarantine(table, "small_files").drop("message_id"), untimed(raw_df)
    )
    file_row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(table.path).glob("e*/*.parquet")
    ]
    assert max(file_row_counts) < len(skewed_rows) / 2


def test_empty_input_returns_no_rows(spark):
    assert sessionize(make_timestamped_events_df(spark, [])).collect() == []


def test_carryover_state_resumes_sessionization_mid_slot(spark, awkward_data):
    events_df = timed(read_dataset(spark, awkward_data, "shop_events"))
    is_before_cutoff = (
        F.col("event_second") < datetime(2024, 3, 3, 14, 57, 7, tzinfo=UTC).timestamp()
    )
    first_batch_df = sessionize(events_df.filter(is_before_cutoff))
    second_batch_df = sessionize(
        events_df.filter(~is_before_cutoff), carry=get_carryover_state(first_batch_df)
    )
    assert_same_rows(first_batch_df.unionByName(second_batch_df), sessionize(events_df))


def test_session_id_truncates_sequence_number_to_six_digits(spark):
    carryover_df = make_df(
        spark,
        [(1, 0, 1_234_566, datetime(1970, 1, 1, 9))],
        "user_id long, last_second long, session_seq long, session_start_time_kst timestamp_ntz",
    )
    row = sessionize(
        make_timestamped_events_df(spark, [event(1, "2024-01-01 00:00:00")]),
        carry=carryover_df,
    ).first()
    assert (row.session_seq, row.generated_session_id) == (
        1_234_567,
        "1_20240101090000_123456",
    )


def test_supports_custom_user_column_and_tie_breakers(spark):
    log_df = make_df(
        spark,
        [
            ("ann", datetime(2024, 1, 1, 0, 0, 0, 900), 1),
            ("ann", datetime(2024, 1, 1), 2),
        ],
        "visitor string, ts timestamp_ntz, event_id int",
    )
    sessions_df = sessionize(
        timed_log(log_df, "visitor", "ts"), tie_breakers=["event_id"]
    )
    assert collect_sorted_rows(
        sessions_df.select("event_id", "gap_seconds", "generated_session_id")
    ) == [
        (1, None, "ann_20240101090000_000001"),
        (2, 0, "ann_20240101090000_000001"),
    ]


@pytest.mark.parametrize(
    ("hot_second", "product"),
    [("id", "0L"), ("0L", "0L"), ("0L", "id")],
    ids=["crawler", "copies", "stopped clock"],
)
def test_skewed_user_is_distributed_across_tasks(spark, hot_second, product):
    total_rows = 120_000
    events_df = spark.range(total_rows).selectExpr(
        "if(id % 4 = 0, id, -1) AS user_id",
        f"if(id % 4 = 0, id, {hot_second}) AS event_second",
        f"{product} AS product_id",
    )
    with runtime.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sessions_df = sessionize(events_df, crowded_slot_events=1000)
        result = sessions_df.select(
            F.spark_partition_id().alias("task"), "is_new_session"
        ).toArrow()
    assert result.num_rows == total_rows
    assert sum(result["is_new_session"].to_pylist()) == total_rows // 4 + 1
    assert max(Counter(result["task"].to_pylist()).values()) < total_rows / 5


def test_skewed_slots_beyond_broadcast_limit_produce_same_rows(
    spark, awkward_data, monkeypatch
):
    events_df = timed(read_dataset(spark, awkward_data, "shop_events"))
    monkeypatch.setattr(
        import_module("sessionflow.operators.sessionize"), "MAX_CROWDED_SLOTS", 3
    )
    assert_same_rows(
        sessionize(events_df, crowded_slot_events=2),
        sessionize(events_df, crowded_slot_events=None),
    )
