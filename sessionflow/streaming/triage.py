"""Deduplicate feed messages and classify them as on time or rejected.

Watermarks drop late rows silently, so messages are classified and persisted before any watermark
is applied. The stateful views then read only messages that cannot be behind their watermark.
Every message therefore either reaches the views or is rejected with one of these reasons:

    invalid_time  the event has no valid timestamp
    late          the message was received more than the allowed delay after its event time
    overtaken     the message was received on time, but its file landed after messages received
                  more than the allowed delay after its event time (e.g. due to a slow collector)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from sessionflow.functions.times import MICROS, epoch_micros
from sessionflow.operators.barrier import with_pushdown_barrier
from sessionflow.operators.timing import with_event_second
from sessionflow.runtime import Scratch
from sessionflow.schema import EVENT_COLUMNS, FEED_SCHEMA, build_schema
from sessionflow.sources.files import FileSystem
from sessionflow.streaming.feed import delay_micros, drop_heartbeats
from sessionflow.streaming.sinks import start_upsert

MAX_DELAY_SECONDS = 600
CLASSIFIED_SCHEMA = build_schema(
    FEED_SCHEMA, event_second=LongType(), reason=StringType()
)


class ClassifiedMessageStore:
    """Classified messages, written atomically to one `<batch ID>_<high-water mark>` directory per batch.

    The high-water mark is the latest `received_at` seen so far, in epoch microseconds.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay_seconds: int = MAX_DELAY_SECONDS
    ) -> None:
        self.spark = spark
        self.max_delay_seconds = max_delay_seconds
        self._drafts = f"{path}/drafts"
        self._judged = f"{path}/judged"
        self._files = FileSystem(spark, path)
        self._files.make_folder(self._judged)

    def start(self, feed: DataFrame, checkpoint: str) -> StreamingQuery:
        return start_upsert(feed, self.add, checkpoint)

    def add(self, messages_df: DataFrame, batch_id: int) -> None:
        """Classify and store messages not seen in earlier batches. Replaying a batch is a no-op."""
        high_water_marks = {
            name: int(name.partition("_")[2])
            for name in self._files.names(self._judged)
        }
        prefix = f"{batch_id:012d}_"
        received_micros = epoch_micros("received_at")
        min_received, max_received = messages_df.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_received is None or any(
            name.startswith(prefix) for name in high_water_marks
        ):
            return

        # Duplicates share `received_at`, so batches with a lower high-water mark cannot contain any.
        new_df = messages_df.distinct()
        if recent_paths := [
            f"{self._judged}/{name}"
            for name, mark in high_water_marks.items()
            if mark >= min_received
        ]:
            existing_df = self.spark.read.schema(CLASSIFIED_SCHEMA).parquet(
                *recent_paths
            )
            new_df = new_df.join(existing_df, "message_id", "left_anti")

        high_water_mark = max(high_water_marks.values(), default=min_received)
        max_delay_micros = self.max_delay_seconds * MICROS
        reason = (
            F.when(F.col("event_second").isNull(), "invalid_time")
            .when(delay_micros() > max_delay_micros, "late")
            .when(
                F.col("event_second") * MICROS < high_water_mark - max_delay_micros,
                "overtaken",
            )
        )
        with Scratch(self.spark, "batch", self._drafts) as staging:
            classified_df = with_event_second(new_df).withColumn("reason", reason)
            classified_df.write.parquet(f"{staging.path}/rows")
            self._files.move(
                f"{staging.path}/rows",
                f"{self._judged}/{prefix}{max(high_water_mark, max_received)}",
            )

    def on_time_events(self) -> DataFrame:
        """Return a stream of on-time messages with `event_second` and a watermarked `event_instant`.

        The watermark is based on arrival time, and `event_instant` inherits it. With an event-time
        watermark, one producer whose clock runs ahead could cause all other events to be dropped.
        """
        reader = self.spark.readStream.schema(CLASSIFIED_SCHEMA)
        messages_df = (
            reader.parquet(self._judged, recursiveFileLookup=True).withColumn(
                "receipt", F.timestamp_micros(epoch_micros("received_at"))
            )
            # Add one second because Spark also drops rows exactly at the watermark.
            .withWatermark("receipt", f"{self.max_delay_seconds + 1} seconds")
        )
        event_instant = F.timestamp_seconds("event_second").alias(
            "event_instant", metadata=messages_df.schema["receipt"].metadata
        )
        # Block predicate pushdown: every message and heartbeat must advance the watermark.
        on_time_df = with_pushdown_barrier(messages_df).filter(F.col("reason").isNull())
        return on_time_df.select(
            "message_id", *EVENT_COLUMNS, "event_second", event_instant
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated messages excluded from `on_time_events`, with their `reason`."""
        reader = self.spark.read.schema(CLASSIFIED_SCHEMA)
        classified_df = reader.parquet(self._judged, recursiveFileLookup=True)
        return (
            drop_heartbeats(classified_df)
            .filter(F.col("reason").isNotNull())
            .drop("event_second")
        )
