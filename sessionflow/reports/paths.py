"""Path analysis: the most frequent action sequences within sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import before, sum_columns
from sessionflow.functions.events import or_unknown, time_form
from sessionflow.operators.slots import (
    SESSION_KEY,
    SLOT_KEY,
    number_sessions,
    with_slot,
)
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import Scratch, materialize

OPENING_CHARS = 128


def top_paths(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    count: int = 50,
    opening_chars: int = OPENING_CHARS,
) -> DataFrame:
    """Return the `count` most frequent full paths, collapsing consecutive duplicate actions.

    Crawler sessions can be unbounded, so paths are counted by a fingerprint combined from
    per-slot hashes instead of by their full text. They are ranked by session count and a prefix
    of `opening_chars` characters. Only the top `count` paths, including ties, are then
    reconstructed, each from one representative session.
    """
    session_count = F.col("session_count")
    with Scratch(events.sparkSession, "paths") as scratch:
        segments = scratch.save(_build_path_segments(events, rule))
        paths, metrics = scratch.save_measured(
            _count_paths(segments, opening_chars), total=F.sum(session_count)
        )
        sort_key = F.struct((-session_count).alias("fewer"), "opening")
        cutoff = paths.orderBy(sort_key).limit(count).agg(F.max(sort_key)).scalar()
        order_cols = [F.desc("session_count"), F.col("action_path")]
        candidates = _spell_out(paths.filter(sort_key <= cutoff), segments).orderBy(
            order_cols
        )
        ranked = candidates.limit(count).select(
            F.row_number().over(Window.orderBy(order_cols)).alias("path_rank"),
            "action_path",
            session_count,
            (session_count / F.lit(metrics.get("total"))).alias("session_share"),
        )
        return materialize(ranked, "paths")


def _aggregate_slot_actions(events: DataFrame, rule: SessionRule) -> DataFrame:
    """Collect each slot's ordered `actions`, deduplicating events by time and type."""
    distinct_events = F.collect_set(F.struct("event_second", time_form(), "event_type"))
    event_types = F.sort_array(distinct_events).event_type
    return (
        with_slot(events, rule)
        .groupBy(*SLOT_KEY)
        .agg(
            F.min("event_second").alias("first_second"),
            F.max("event_second").alias("last_second"),
            F.count("*").alias("event_count"),
            F.transform(event_types, or_unknown).alias("actions"),
        )
        .withColumn("actions", _drop_consecutive_duplicates("actions"))
    )


def _build_path_segments(events: DataFrame, rule: SessionRule) -> DataFrame:
    """Return the `steps` each slot adds to the path of its `session`, with their offset in the path.

    Actions are joined and re-split on the separator, so identical path strings have identical steps.
    """
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    repeats_prev_action = F.lag(F.element_at("actions", -1)).over(
        session_window
    ) == F.element_at("actions", 1)
    new_actions = F.slice(
        "actions", F.when(repeats_prev_action, 2).otherwise(1), F.size("actions")
    )
    step_offset = F.coalesce(
        F.sum(F.size("steps")).over(before(session_window)), F.lit(0)
    )
    return (
        number_sessions(_aggregate_slot_actions(events, rule), rule)
        .withColumn("actions", new_actions)
        .filter(F.size("actions") > 0)
        .withColumn("steps", F.split(F.array_join("actions", ">"), ">"))
        .select(
            F.struct(*SESSION_KEY).alias("session"),
            step_offset.alias("earlier"),
            "steps",
        )
    )


def _count_paths(pieces: DataFrame, opening_chars: int) -> DataFrame:
    """Return each path's `session_count`, prefix (`opening`) and a representative `session`."""
    step_hashes = F.transform(
        "steps", lambda step, index: F.xxhash64(F.col("earlier") + index, step)
    )
    segment_hash = F.aggregate(
        step_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    prefix = F.left(
        _concat_segments(F.col("earlier") <= opening_chars), F.lit(opening_chars)
    )
    return (
        pieces.withColumns({"part": segment_hash, "length": F.size("steps")})
        .groupBy("session")
        .agg(
            F.bit_xor("part").alias("fingerprint"),
            *sum_columns("length"),
            prefix.alias("opening"),
        )
        .groupBy("fingerprint", "length", "opening")
        .agg(F.count("*").alias("session_count"), F.min("session").alias("session"))
    )


def _spell_out(paths: DataFrame, pieces: DataFrame) -> DataFrame:
    segments_by_session = paths.join(pieces, "session").groupBy(
        "session", "session_count"
    )
    return segments_by_session.agg(_concat_segments(F.lit(True)).alias("action_path"))


def _concat_segments(condition: Column) -> Column:
    """Build an aggregate that concatenates a session's segments matching `condition`, in order."""
    segments = F.collect_list(F.when(condition, F.struct("earlier", "steps")))
    return F.array_join(F.flatten(F.sort_array(segments).steps), ">")


def _drop_consecutive_duplicates(actions_col: str) -> Column:
    return F.filter(
        actions_col,
        lambda action, index: ~action.eqNullSafe(F.get(actions_col, index - 1)),
    )
