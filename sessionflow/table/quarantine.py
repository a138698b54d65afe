"""Quarantine for invalid rows, stored alongside the table by run id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from sessionflow.schema import EVENT_SCHEMA, build_schema
from sessionflow.sources.datasets import create_empty_df
from sessionflow.table.session_table import SessionTable

QUARANTINE_DIR = "_quarantine"
# Only rows from the feed have a message id.
QUARANTINE_SCHEMA = build_schema(build_schema(message_id=LongType()), EVENT_SCHEMA)


def quarantine_rows(table: SessionTable, invalid_rows: DataFrame, run_id: str) -> None:
    invalid_rows.hint("rebalance").write.parquet(
        table.next_attempt(QUARANTINE_DIR, run_id)
    )


def quarantine_folder(table: SessionTable, source_dir: str, run_id: str) -> None:
    """Move a directory of rows already written by the run into quarantine."""
    table.files.move(source_dir, table.next_attempt(QUARANTINE_DIR, run_id))


def record_empty_quarantine(table: SessionTable, run_id: str) -> None:
    """Record a clean attempt so an earlier attempt's invalid rows are not attributed to it."""
    if table.attempts(QUARANTINE_DIR, run_id):
        table.files.make_folder(table.next_attempt(QUARANTINE_DIR, run_id))


def read_quarantine(table: SessionTable, run_id: str) -> DataFrame:
    """Read the rows quarantined by the latest attempt for `run_id`."""
    attempt_dirs = table.attempts(QUARANTINE_DIR, run_id)
    if not attempt_dirs:
        return create_empty_df(table.spark, QUARANTINE_SCHEMA)
    return table.spark.read.schema(QUARANTINE_SCHEMA).parquet(attempt_dirs[-1])
