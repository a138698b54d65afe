"""Sessionization over pre-aggregated time slots instead of individual events.

A slot is shorter than the session gap, so a session can only start at the first event of a slot.
Events are therefore pre-aggregated, map-side, to one row per user and slot. The window that then
numbers a user's sessions sees at most 288 rows per day (at the default gap), regardless of how many
events that user has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import so_far
from sessionflow.functions.sessions import opens_session
from sessionflow.functions.times import floor_div, local_date, local_time
from sessionflow.operators.barrier import with_pushdown_barrier
from sessionflow.operators.joins import null_safe_join
from sessionflow.rule import DEFAULT_RULE, SessionRule

SLOT_KEY = ("user_id", "slot")
SESSION_KEY = ("user_id", "session_seq")

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
Measure = tuple[Callable[[Column], Column], Column]


def with_slot(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Add `slot`, the index of the time slot that contains each event's `event_second`."""
    return events.withColumn("slot", floor_div("event_second", rule.slot_seconds))


def slot_local_date(rule: SessionRule = DEFAULT_RULE) -> Column:
    """Return the local date of the `slot` column."""
    return local_date(F.col("slot") * rule.slot_seconds, rule.zone)


def aggregate_activity_slots(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, **measures: Measure
) -> DataFrame:
    """Compute `first_second`, `last_second`, `event_count` and `measures` per user and slot."""
    return (
        with_slot(events, rule)
        .groupBy(*SLOT_KEY)
        .agg(
            *_slot_aggregates(),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in measures.items()
            ),
        )
    )


def number_sessions(
    slots: DataFrame, rule: SessionRule = DEFAULT_RULE, carry: DataFrame | None = None
) -> DataFrame:
    """Add `prev_second`, `opens_session`, `session_seq` and `session_start_time_kst` to slots.

    `carry` is the prior state for incremental runs: one row per user, with the `last_second`,
    `session_seq` and `session_start_time_kst` of the user's latest event before these slots.
    """
    is_new_session = F.col("opens_session")
    seq_increment = is_new_session.cast("long")
    start_time = local_time("first_second", rule.zone)
    if carry is not None:
        prior_state = carry.select(
            "user_id",
            "last_second",
            F.lit(0).alias("event_count"),
            F.struct("session_seq", "session_start_time_kst").alias("carried"),
        )
        slots = slots.unionByName(prior_state, allowMissingColumns=True)
        seq_increment = F.coalesce("carried.session_seq", seq_increment)
        start_time = F.coalesce("carried.session_start_time_kst", start_time)

    user_window = Window.partitionBy("user_id").orderBy("last_second")
    gap = F.col("first_second") - F.col("prev_second")
    latest_start = F.last(F.when(is_new_session, start_time), ignorenulls=True)
    return (
        slots.withColumn("prev_second", F.lag("last_second").over(user_window))
        .withColumn("opens_session", opens_session(gap, rule.gap_seconds))
        .withColumns(
            {
                "session_seq": F.sum(seq_increment).over(so_far(user_window)),
                "session_start_time_kst": latest_start.over(so_far(user_window)),
            }
        )
        .filter(F.col("event_count") > 0)
        .drop("carried")
    )


def build_session_slots(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, **measures: Measure
) -> DataFrame:
    """Aggregate timestamped events into activity slots and assign each slot to a session."""
    return number_sessions(aggregate_activity_slots(events, rule, **measures), rule)


def aggregate_sessions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, **measures: Measure
) -> DataFrame:
    """Return each session's key, start, first/last second, duration, event count and measures."""
    aggregates = (
        agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in measures.items()
    )
    return aggregate_sessions_from_slots(
        build_session_slots(events, rule, **measures), *aggregates
    )


def aggregate_sessions_from_slots(slots: DataFrame, *aggregates: Column) -> DataFrame:
    """Like `aggregate_sessions`, but roll up sessionized slots, with any extra `aggregates`."""
    return (
        slots.groupBy(*SESSION_KEY, "session_start_time_kst")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("event_count").alias("event_count"),
            *aggregates,
        )
        .withColumn("duration_seconds", F.col("last_second") - F.col("first_second"))
    )


def aggregate_session_details(
    events: DataFrame,
    rule: SessionRule,
    keys: Mapping[str, Column],
    aggregates: Sequence[Column] = (),
    relevant: Column | None = None,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Group events matching `relevant` by user, slot and `keys`, and add each group's session.

    Sessions are derived from all `events` in the same scan, by aggregating at both group and slot
    level, as with grouping sets. Each group has the activity slot columns and the `aggregates`.
    `narrow` can filter the groups before they are joined to their sessions.
    """
    row_filter = F.col("is_slot") | (F.lit(True) if relevant is None else relevant)
    detail_keys = [
        F.when(~F.col("is_slot"), key).alias(name) for name, key in keys.items()
    ]
    df = with_pushdown_barrier(
        with_slot(events, rule)
        .withColumn("is_slot", F.explode(F.lit([True, False])))
        .filter(row_filter)
        .groupBy(*SLOT_KEY, "is_slot", *detail_keys)
        .agg(*_slot_aggregates(), *aggregates)
    )
    sessions = number_sessions(df.filter("is_slot"), rule).select(
        *SLOT_KEY, "session_seq", "session_start_time_kst"
    )
    return null_safe_join(
        narrow(df.filter(~F.col("is_slot"))), sessions, SLOT_KEY
    ).drop("is_slot")


def _slot_aggregates() -> list[Column]:
    return [
        F.min("event_second").alias("first_second"),
        F.max("event_second").alias("last_second"),
        F.count("*").alias("event_count"),
    ]
