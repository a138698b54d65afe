"""Stream incoming CSV exports into an event table partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, TimestampNTZType

from sessionflow.operators.timing import with_local_time_columns
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY, EVENT_SCHEMA, build_schema
from sessionflow.streaming.sinks import start_append

INGESTED_SCHEMA = build_schema(
    EVENT_SCHEMA, event_time_kst=TimestampNTZType(), event_date_kst=StringType()
)


def start_ingest(
    raw_df: DataFrame, path: str, checkpoint: str, rule: SessionRule = DEFAULT_RULE
) -> StreamingQuery:
    """Append raw rows exactly once, partitioned by local date, and quarantine invalid timestamps.

    A single query writes both `quarantined=false` and `quarantined=true`, so each file is read
    once. The query is stateless, so late events are always appended. Each micro-batch is
    rebalanced by date, splitting large partitions, to limit the number of output files.
    """
    events_df = with_local_time_columns(raw_df, rule).select(
        *INGESTED_SCHEMA.names, F.isnull(DAY).alias("quarantined")
    )
    return start_append(
        events_df.hint("rebalance", DAY), path, checkpoint, ["quarantined", DAY]
    )


def read_ingested_events(spark: SparkSession, path: str) -> DataFrame:
    return (
        _read_ingest_output(spark, path)
        .filter(~F.col("quarantined"))
        .select(INGESTED_SCHEMA.names)
    )


def read_quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    return (
        _read_ingest_output(spark, path)
        .filter("quarantined")
        .select(EVENT_SCHEMA.names)
    )


def _read_ingest_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        build_schema(INGESTED_SCHEMA, quarantined=BooleanType())
    ).parquet(path)
