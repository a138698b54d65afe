"""Streaming sinks for exactly-once appends and idempotent upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sessionflow.runtime import settings

# Pre-aggregates each user's events into sessions, so hot keys such as crawlers shuffle few rows.
LOCAL_SESSION_MERGE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_append(
    df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append to Snappy Parquet. The sink's metadata log hides duplicate files from batch retries."""
    with settings(df.sparkSession, {LOCAL_SESSION_MERGE: "true"}):
        return df.writeStream.start(
            path,
            format="parquet",
            partitionBy=list(partition_by),
            checkpointLocation=checkpoint,
            compression="snappy",
        )


def start_upsert(
    df: DataFrame,
    upsert: Callable[[DataFrame, int], object],
    checkpoint: str,
    every_seconds: int = 0,
) -> StreamingQuery:
    """Call `upsert` with each micro-batch and its ID. A failed batch is replayed on restart."""
    writer = df.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(processingTime=f"{every_seconds} seconds").start()
