"""Row previews for manually inspecting a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators.sessionize import sessionize
from sessionflow.operators.timing import with_local_time_columns
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY

PREVIEW_EVENT_LIMIT = 20
TRACE_EVENT_LIMIT = 50

# Load stages as (name, row limit, derived columns available at that stage).
PREVIEW_STAGES = (
    ("raw", 5, ()),
    ("time", 5, ("event_time_kst",)),
    ("day", 10, ("event_time_kst", DAY)),
)


def sessionize_first_events(
    events: DataFrame, limit: int, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize the first `limit` events, ordered by user and time, as a full load would.

    An event's session depends only on the user's earlier events, which are all in this subset, so
    nothing else needs to be sessionized.
    """
    first_events = (
        events.select("user_id", "event_second")
        .orderBy("user_id", "event_second")
        .limit(limit)
    )
    # Sessionizing reads its input more than once; reusing the shuffle avoids rescanning the log.
    return sessionize(
        first_events.repartition("user_id"), rule, crowded_slot_events=None
    )


def get_first_events(stored: DataFrame, limit: int = PREVIEW_EVENT_LIMIT) -> DataFrame:
    """Return the first events, ordered by user and time, with their day and session id."""
    preview = stored.select("user_id", "event_time_kst", DAY, "generated_session_id")
    return preview.orderBy("user_id", "event_time_kst").limit(limit)


def session_trace(stored: DataFrame, limit: int = TRACE_EVENT_LIMIT) -> DataFrame:
    """Return the first events in user and timeline order, with their session assignment columns."""
    order_cols = ["user_id", "event_time_utc", F.desc_nulls_first("gap_seconds")]
    return (
        stored.orderBy(order_cols)
        .limit(limit)
        .select(
            "user_id",
            "event_time_kst",
            "prev_event_time_kst",
            "gap_seconds",
            "is_new_session",
            "session_seq",
            "generated_session_id",
        )
    )


def stage_previews(raw: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Preview a few arbitrary rows at each load stage: raw, with local time, and with a day key."""
    previews = [
        with_local_time_columns(raw.limit(limit), rule).select(
            F.lit(stage).alias("stage"), "user_id", "event_time", *derived_cols
        )
        for stage, limit, derived_cols in PREVIEW_STAGES
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), previews)
    row_no = F.row_number().over(
        Window.partitionBy("stage").orderBy("event_time", "user_id")
    )
    return combined.select("stage", row_no.alias("row_no"), *combined.columns[1:])
