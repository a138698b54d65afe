"""Parse raw logs into timestamped events: rows with a `user_id` and a UTC epoch `event_second`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from sessionflow.functions.times import (
    day_key,
    epoch_second,
    local_time,
    local_week,
    parse_event_second,
    to_timestamp_ntz,
)
from sessionflow.operators.barrier import with_column_barrier
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY


def with_event_second(raw: DataFrame) -> DataFrame:
    """Add `event_second`, which is null where `event_time` is missing or invalid."""
    return with_column_barrier(raw, "event_second", parse_event_second())


def timed(raw: DataFrame) -> DataFrame:
    """Return the rows with a valid `event_time`, adding `event_second`."""
    return with_event_second(raw).filter(F.col("event_second").isNotNull())


def untimed(raw: DataFrame) -> DataFrame:
    """Return the rows with a missing or invalid `event_time`, which `timed` drops."""
    return raw.filter(parse_event_second().isNull())


def timed_log(raw: DataFrame, user_col: str, time_col: str) -> DataFrame:
    """Convert any log to timestamped events. `time_col` must be a UTC string or a timestamp."""
    dtype = raw.schema[time_col].dataType
    converters = {
        StringType: parse_event_second,
        TimestampNTZType: epoch_second,
        TimestampType: F.unix_seconds,
    }
    if type(dtype) not in converters:
        raise TypeError(
            f"{time_col} must be text or a timestamp, not {dtype.simpleString()}"
        )
    events = with_column_barrier(raw, "event_second", converters[type(dtype)](time_col))
    return events.withColumn("user_id", F.col(user_col)).dropna(subset=["event_second"])


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null `user_id`."""
    return events.filter(F.col("user_id").isNotNull())


def with_local_time_columns(
    raw: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Add each row's UTC time, local time, day key and week; all null for an invalid timestamp."""
    columns = {
        "event_time_utc": to_timestamp_ntz("event_second"),
        "event_time_kst": local_time("event_second", rule.zone),
        DAY: day_key("event_second", rule.zone),
        "week_start_kst": local_week("event_second", rule.zone),
    }
    return with_event_second(raw).withColumns(columns).drop("event_second")
