"""Reports on how reloads, split loads and late-arriving events affect rows and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_if, sum_columns
from sessionflow.functions.sessions import session_id
from sessionflow.functions.times import day_key, to_timestamp_ntz, to_epoch_seconds
from sessionflow.operators.slots import (
    SESSION_KEY,
    number_sessions,
    aggregate_session_details,
    build_session_slots,
)
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY, EVENT_COLUMNS


def diff_event_counts(
    old: DataFrame, new: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return events whose occurrence counts differ between two logs, on the days both cover.

    Both inputs need `event_second`. The list of shared days is bounded by the calendar, so it is
    broadcast and rows from other days are never shuffled.
    """
    old, new = (
        df.withColumn(DAY, day_key("event_second", rule.zone)) for df in (old, new)
    )
    shared_days = F.broadcast(
        old.select(DAY).distinct().join(new.select(DAY).distinct(), DAY)
    )
    return (
        _union_with_source_flag(old, new)
        .join(shared_days, DAY)
        .groupBy(*EVENT_COLUMNS, DAY)
        .agg(
            F.count_if("is_old").alias("old_count"),
            F.count_if(~F.col("is_old")).alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )


def find_session_changes(
    events: DataFrame, late_events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Map each session that is merged, extended or renumbered by `late_events` to its new id.

    Slots hold both their old and new time bounds, so both session numberings share one shuffle
    by user.
    """
    old_second = F.when(F.col("is_old"), F.col("event_second"))
    session_id_col = session_id()
    timelines = (df.select("user_id", "event_second") for df in (events, late_events))
    slots = build_session_slots(
        _union_with_source_flag(*timelines),
        rule,
        old_first=(F.min, old_second),
        old_last=(F.max, old_second),
        old_count=(F.sum, F.col("is_old").cast("long")),
    )
    old_slots = slots.select(
        "user_id",
        session_id_col.alias("new_session_id"),
        F.sum("event_count")
        .over(Window.partitionBy(*SESSION_KEY))
        .alias("new_event_count"),
        F.col("old_first").alias("first_second"),
        F.col("old_last").alias("last_second"),
        F.col("old_count").alias("event_count"),
    ).filter(F.col("event_count") > 0)

    has_new_events = F.col("new_event_count") > F.col("old_event_count")
    is_merged = F.count("*").over(Window.partitionBy("user_id", "new_session_id")) > 1
    change_kind = (
        F.when(is_merged, "merged")
        .when(has_new_events, "extended")
        .otherwise("renumbered")
    )
    return (
        number_sessions(old_slots, rule)
        .groupBy(
            "user_id",
            session_id_col.alias("old_session_id"),
            "new_session_id",
            "new_event_count",
        )
        .agg(F.sum("event_count").alias("old_event_count"))
        .withColumn("change_kind", change_kind)
        .filter(has_new_events | (F.col("old_session_id") != F.col("new_session_id")))
        .select(
            "old_session_id",
            "new_session_id",
            "old_event_count",
            "new_event_count",
            "change_kind",
        )
    )


def compute_split_load_losses(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count daily lost rows, lost users and split sessions if UTC months were loaded separately.

    Assumes that each load overwrites entire day partitions.
    """

    def is_latest_month(*keys: str) -> Column:
        return F.col("month") == F.max("month").over(Window.partitionBy(*keys))

    slots = build_session_slots(events, rule).withColumns(
        {
            DAY: day_key("first_second", rule.zone),
            "month": F.trunc(to_timestamp_ntz("first_second").cast("date"), "month"),
        }
    )
    counts_by_latest_month = (
        slots.withColumn("cut", F.col("opens_session") & ~is_latest_month(*SESSION_KEY))
        .withColumn("latest", is_latest_month("user_id", DAY))
        .groupBy("user_id", DAY)
        .agg(
            F.max("month").alias("month"),
            F.sum("event_count").alias("row_count"),
            sum_if(F.col("latest"), "event_count").alias("rows_in_month"),
            F.count_if("cut").alias("cut_sessions"),
        )
        .groupBy(DAY, "month")
        .agg(
            F.count("user_id").alias("users"),
            *sum_columns("row_count", "rows_in_month", "cut_sessions"),
        )
    )
    retained_count = F.max_by("rows_in_month", "month")
    return counts_by_latest_month.groupBy(DAY).agg(
        *sum_columns("row_count"),
        retained_count.alias("kept_rows"),
        (F.sum("row_count") - retained_count).alias("lost_rows"),
        (F.sum("users") - F.max_by("users", "month")).alias("lost_users"),
        *sum_columns("cut_sessions"),
    )


def count_stale_session_rows(
    stored_events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count rows per day whose stored session start or sequence number differs when recomputed."""
    events = stored_events.withColumn(
        "event_second", to_epoch_seconds("event_time_utc")
    )
    stored_columns = {
        DAY: F.col(DAY),
        "stored_start": F.col("session_start_time_kst"),
        "stored_seq": F.col("session_seq"),
    }
    start_mismatch = ~F.col("stored_start").eqNullSafe(F.col("session_start_time_kst"))
    seq_mismatch = ~F.col("stored_seq").eqNullSafe(F.col("session_seq"))
    return (
        aggregate_session_details(events, rule, keys=stored_columns)
        .withColumnRenamed("event_count", "row_count")
        .groupBy(DAY)
        .agg(
            *sum_columns("row_count"),
            sum_if(start_mismatch, "row_count").alias("wrong_start_rows"),
            sum_if(seq_mismatch, "row_count").alias("wrong_seq_rows"),
        )
    )


def _union_with_source_flag(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_old", F.lit(True)).unionByName(
        new.withColumn("is_old", F.lit(False))
    )
