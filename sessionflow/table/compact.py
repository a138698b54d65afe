"""Compact partitions with many small files into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.layout import repartition_by_layout, plan_files
from sessionflow.schema import DAY
from sessionflow.sources.datasets import create_literal_df
from sessionflow.table.backup import roll_back
from sessionflow.table.publish import PublishAttempt
from sessionflow.table.runs import RunRecord, resolve_run_id
from sessionflow.table.session_table import SessionTable

TARGET_FILE_BYTES = 256 * 1024 * 1024


def get_daily_file_stats(table: SessionTable) -> DataFrame:
    """Return `file_count`, `byte_count` and `row_count` per day, without reading data columns."""
    if not table.partitions():
        schema = f"{DAY} string, file_count bigint, byte_count bigint, row_count bigint"
        return create_literal_df(table.spark, [], schema)
    return (
        table.read()
        .groupBy(
            DAY,
            F.col("_metadata.file_path"),
            F.col("_metadata.file_size").alias("file_bytes"),
        )
        .count()
        .groupBy(DAY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("file_bytes").alias("byte_count"),
            F.sum("count").alias("row_count"),
        )
    )


def compact(
    table: SessionTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    run_id: str | None = None,
) -> RunRecord | None:
    """Compact partitions with more files than their size requires. Return None if there are none.

    Compaction uses the same staging, row validation, backup and rollback steps as a load.
    """
    run_id = resolve_run_id(run_id)
    roll_back(table, run_id)
    daily_stats = get_daily_file_stats(table).collect()
    target_file_counts = plan_files(
        {row[DAY]: row.byte_count for row in daily_stats}, target_file_bytes
    )
    row_counts = {
        row[DAY]: row.row_count
        for row in daily_stats
        if row.file_count > target_file_counts[row[DAY]]
    }
    if not row_counts:
        return None

    # Assign rows to files by a hash of their position, so even heavy duplication causes no skew.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    source_df = table.read_stored(row_counts).withColumn("position", position_hash)
    layout = {
        day: num_files
        for day, num_files in target_file_counts.items()
        if day in row_counts
    }
    repartitioned_df = repartition_by_layout(
        source_df, layout, F.col(DAY).cast("date"), F.col("position")
    )
    with PublishAttempt(table, run_id) as attempt:
        attempt.stage_files(
            repartitioned_df.sortWithinPartitions("user_id", "event_time_utc"),
            row_counts,
        )
        return attempt.commit()
