"""The live feed: a landing directory where the collector writes messages as Parquet.

Messages may be redelivered as exact duplicates. A row with a null `message_id` is a heartbeat,
which only reports the collector's current time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.times import MICROS, epoch_micros, to_timestamp_ntz
from sessionflow.schema import FEED_SCHEMA

# Sentinel value later than any timestamp with a four-digit year.
END_OF_FEED_SECOND = 10**12


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).parquet(
        feed_dir, recursiveFileLookup=True
    )


def close_feed(spark: SparkSession, feed_dir: str) -> None:
    """Append an end-of-feed heartbeat so that jobs flush their open sessions and windows."""
    heartbeat = to_timestamp_ntz(F.lit(END_OF_FEED_SECOND)).alias("received_at")
    spark.range(1, numPartitions=1).select(heartbeat).write.mode("append").parquet(
        feed_dir
    )


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("message_id").isNotNull())


def delay_micros() -> Column:
    """Return the delay from `event_second` to `received_at`, in microseconds."""
    return epoch_micros("received_at") - F.col("event_second") * MICROS
