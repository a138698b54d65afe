"""Streaming jobs that keep their state in tables so they can accept arbitrarily late messages.

Each batch function is idempotent and safe to retry after a full or partial run.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.times import (
    MICROS,
    WEEK_SECONDS,
    epoch_second,
    floor_div,
    local_date,
    local_week,
)
from sessionflow.operators.joins import null_safe_join
from sessionflow.operators.slots import (
    SLOT_KEY,
    aggregate_activity_slots,
    number_sessions,
)
from sessionflow.operators.timing import timed
from sessionflow.reports.weekly import WEEK, weekly_activity_from_slots
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import Scratch
from sessionflow.schema import DAY, FEED_SCHEMA, build_schema
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.streaming.feed import delay_micros, drop_heartbeats
from sessionflow.streaming.sinks import start_upsert
from sessionflow.table.incremental import merge_messages
from sessionflow.table.session_table import SessionTable, touched_days
from sessionflow.table.weekly_report import REPORT_SCHEMA, open_report_table

SLOT_SCHEMA = build_schema(
    **dict.fromkeys(
        (*SLOT_KEY, "first_second", "last_second", "event_count"), LongType()
    ),
    batch=LongType(),
    week_start_kst=DateType(),
)
CHANGE_SCHEMA = build_schema(build_schema(batch=LongType()), REPORT_SCHEMA)
_COUNTS = REPORT_SCHEMA.names[:-1]
LATE_EVENT_SCHEMA = build_schema(
    FEED_SCHEMA, delay_seconds=LongType(), event_date_kst=StringType()
)
LATE_DAY_SCHEMA = build_schema(
    **dict.fromkeys(("late_events", "late_users", "max_delay_seconds"), LongType()),
    event_date_kst=StringType(),
)


def start_session_table(
    feed: DataFrame, table: SessionTable, checkpoint: str, every_seconds: int = 0
) -> StreamingQuery:
    """Merge each micro-batch into the session table under the run ID `feed_<batch ID>`.

    New rows are appended, but updating an existing row rewrites its whole partition. When late
    events are common, the trigger interval `every_seconds` limits how often that happens.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_messages(table, batch_df, f"feed_{batch_id}")

    return start_upsert(drop_heartbeats(feed), merge_batch, checkpoint, every_seconds)


class LiveWeeklyReport:
    """Weekly user and session counts, maintained incrementally as a sum of per-batch deltas.

    A batch only affects the counts of its own users. Its delta is computed by counting them with
    and without the batch, using the activity slots of earlier batches. Duplicate messages have no
    effect because they do not change a slot's first or last second, and a replayed batch only
    writes identical rows again.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        self.spark, self.rule = spark, rule
        self.report = open_report_table(spark, f"{path}/report")
        self._slots = PartitionedTable(spark, f"{path}/slots", SLOT_SCHEMA)
        self._changes = PartitionedTable(spark, f"{path}/changes", CHANGE_SCHEMA)

    def start(self, feed: DataFrame, checkpoint: str) -> StreamingQuery:
        return start_upsert(feed, self.add, checkpoint)

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        """Store a batch's activity slots and update every week its sessions can affect."""
        rule = self.rule
        last_affected_week = local_week(
            F.col("last_second") + rule.gap_seconds, rule.zone
        )
        affected_weeks = F.sequence(WEEK, last_affected_week, F.expr("INTERVAL 7 DAYS"))
        slot_columns = {
            "batch": F.lit(batch_id).cast("long"),
            WEEK: local_week("first_second", rule.zone),
        }
        with Scratch(self.spark, "live-weekly") as scratch:
            new_df, metrics = scratch.save_measured(
                aggregate_activity_slots(timed(messages_df), rule).withColumns(
                    slot_columns
                ),
                weeks=F.array_distinct(F.flatten(F.collect_set(affected_weeks))),
            )
            if not (weeks := metrics.get("weeks")):
                return
            lookback_offsets = range(math.ceil(rule.gap_seconds / WEEK_SECONDS) + 1)
            candidates_df = self._slots.read(
                w - timedelta(weeks=n) for w in weeks for n in lookback_offsets
            )
            candidates_df = candidates_df.filter(
                (F.col("batch") < batch_id)
                & F.arrays_overlap(affected_weeks, F.lit(weeks))
            )
            existing_df = null_safe_join(
                candidates_df, new_df.select("user_id"), ["user_id"], "left_semi"
            )
            deltas_df = self._difference(existing_df, new_df).filter(
                F.col(WEEK).isin(weeks)
            )
            self._changes.append(deltas_df.withColumn("batch", slot_columns["batch"]))
            self._slots.append(self._slots.clustered(new_df))
        totals_df = (
            self._changes.read(weeks)
            .distinct()
            .groupBy(WEEK)
            .agg(*sum_columns(*_COUNTS))
        )
        self.report.replace_partitions(totals_df)

    def _difference(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        def compute_weekly_counts(slots_df: DataFrame) -> DataFrame:
            merged_df = slots_df.groupBy(*SLOT_KEY).agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                *sum_columns("event_count"),
            )
            return weekly_activity_from_slots(
                number_sessions(merged_df, self.rule), self.rule
            )

        retractions_df = compute_weekly_counts(existing_df).withColumns(
            {name: -F.col(name) for name in _COUNTS}
        )
        return (
            compute_weekly_counts(existing_df.unionByName(new_df))
            .union(retractions_df)
            .groupBy(WEEK)
            .agg(*sum_columns(*_COUNTS))
        )


class ReloadTracker:
    """Track events that arrived after the end of their local day, and the dates affected."""

    def __init__(
        self, spark: SparkSession, path: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        self.rule = rule
        self.events = PartitionedTable(spark, f"{path}/late_events", LATE_EVENT_SCHEMA)
        self.days = PartitionedTable(spark, f"{path}/days", LATE_DAY_SCHEMA)

    def start(self, feed: DataFrame, checkpoint: str) -> StreamingQuery:
        return start_upsert(feed, lambda batch_df, _: self.add(batch_df), checkpoint)

    def add(self, messages_df: DataFrame) -> None:
        """Append late messages, deduplicated by ID, and recompute the stats for their dates."""
        event_day = local_date("event_second", self.rule.zone)
        late_df = (
            timed(messages_df)
            .filter(local_date(epoch_second("received_at"), self.rule.zone) > event_day)
            .withColumn("delay_seconds", floor_div(delay_micros(), MICROS))
            .withColumn(DAY, event_day.cast("string"))
            .select(LATE_EVENT_SCHEMA.names)
        )
        days = touched_days(late_df)
        if not days:
            return
        existing_ids_df = self.events.read(days).select("message_id")
        new_df = late_df.dropDuplicates(["message_id"]).join(
            existing_ids_df, "message_id", "left_anti"
        )
        self.events.append(self.events.clustered(new_df))
        self.days.replace_partitions(
            self.events.read(days)
            .groupBy(DAY)
            .agg(
                F.count("*").alias("late_events"),
                F.count_distinct("user_id").alias("late_users"),
                F.max("delay_seconds").alias("max_delay_seconds"),
            )
        )
