from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from sessionflow import SessionRule, timed_log
from sessionflow.functions import times
from sessionflow.operators.timing import with_local_time_columns
from tests.awkward_data import INVALID_TIMESTAMPS
from tests.support import event, make_df, make_raw_events_df, collect_sorted_rows


def test_parses_only_valid_timestamps_in_exact_format(spark):
    # Additional synthetic timestamps, deliberately malformed for this test.
    invalid = [
        *INVALID_TIMESTAMPS,
        "2024-03-01 10:00:00\n",
        "2023-02-29 00:00:00",
        "２０２４-03-01 10:00:00",
    ]
    valid = [
        "2024-02-29 23:59:59 UTC",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59 UTC",
    ]
    rows = with_local_time_columns(
        make_raw_events_df(spark, (event(1, text) for text in invalid + valid))
    ).collect()
    parsed = {row.event_time: row.event_time_utc for row in rows}
    assert parsed == dict.fromkeys(invalid) | {
        t: datetime.fromisoformat(t[:19]) for t in valid
    }


def test_local_day_and_week_roll_over_at_15_utc(spark):
    rows = [event(1, "2024-01-07 14:59:59 UTC"), event(1, "2024-01-07 15:00:00 UTC")]
    local_time_df = with_local_time_columns(make_raw_events_df(spark, rows))
    assert collect_sorted_rows(
        local_time_df.select("event_time_kst", "event_date_kst", "week_start_kst")
    ) == [
        (datetime(2024, 1, 7, 23, 59, 59), "2024-01-07", date(2024, 1, 1)),
        (datetime(2024, 1, 8), "2024-01-08", date(2024, 1, 8)),
    ]


@pytest.mark.parametrize("zone", ["Asia/Seoul", "America/New_York", "Asia/Kathmandu"])
def test_local_times_match_standard_library_over_full_year(spark, zone):
    time_col = times.local_time("id", zone)
    date_col = times.local_date("id", zone)
    local_time_df = spark.range(1_704_000_000, 1_736_000_000, 3_001).select(
        "id",
        time_col,
        times.format_compact_timestamp(time_col),
        times.local_week("id", zone),
        times.day_start_second(date_col, zone),
    )
    for (
        epoch_second,
        local_time,
        compact_timestamp,
        week_start,
        day_start,
    ) in collect_sorted_rows(local_time_df):
        expected = datetime.fromtimestamp(epoch_second, ZoneInfo(zone))
        assert local_time == expected.replace(tzinfo=None)
        assert compact_timestamp == f"{expected:%Y%m%d%H%M%S}"
        assert week_start == expected.date() - timedelta(days=expected.weekday())
        assert day_start == expected.replace(hour=0, minute=0, second=0).timestamp()


def test_epoch_micros_preserves_utc_timestamp_in_session_time_zone_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    (micros,) = (
        make_df(spark, [(timestamp,)], "t timestamp_ntz")
        .select(times.epoch_micros("t"))
        .first()
    )
    assert datetime(1970, 1, 1) + timedelta(microseconds=micros) == timestamp


def test_timed_log_accepts_string_ntz_and_ltz_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 58, 900_000)
    log_df = make_df(
        spark,
        [
            ("ann", "1969-12-31 23:59:58", timestamp, timestamp.replace(tzinfo=UTC), 1),
            ("bo", None, None, None, None),
        ],
        "visitor string, text string, naive timestamp_ntz, aware timestamp, number int",
    )
    for column in ("text", "naive", "aware"):
        events_df = timed_log(log_df, "visitor", column)
        assert collect_sorted_rows(events_df.select("user_id", "event_second")) == [
            ("ann", -2)
        ]
    with pytest.raises(TypeError):
        timed_log(log_df, "visitor", "number")


@pytest.mark.parametrize(
    ("gap", "slot"), [(1, 1), (7, 6), (299, 225), (300, 300), (3600, 900)]
)
def test_slot_size_divides_15_minutes_and_does_not_exceed_gap(gap, slot):
    assert SessionRule(gap).slot_seconds == slot


def test_session_gap_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        SessionRule(0)
