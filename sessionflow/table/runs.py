"""Run id resolution and the run log, which stores one success record per run id."""

from __future__ import annotations

import re
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType

from sessionflow.schema import build_schema
from sessionflow.sources.datasets import create_literal_df
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table.errors import InvalidRunIdError

# Letters, digits, '_' and '-', with optional padding. Matches identically in Python and Java.
RUN_ID_PATTERN = r"[\x00-\x20]*([A-Za-z0-9_-]*)[\x00-\x20]*"

RECORD_SCHEMA = build_schema(
    request_id=LongType(),
    output_path=StringType(),
    backup_path=StringType(),
    days=ArrayType(StringType()),
    row_count=LongType(),
    completed_at_epoch_millis=LongType(),
    run_id=StringType(),
)


def now_millis() -> int:
    return time.time_ns() // 1_000_000


def resolve_run_id(run_id: str | None, submitted_millis: int | None = None) -> str:
    """Trim and validate a run id, defaulting to `run_<epoch milliseconds>` if it is missing."""
    match = re.fullmatch(RUN_ID_PATTERN, run_id or "")
    if match is None:
        raise InvalidRunIdError(
            f"run id {run_id!r} has characters outside A-Z, a-z, 0-9, '_' and '-'"
        )
    return (
        match[1]
        or f"run_{now_millis() if submitted_millis is None else submitted_millis}"
    )


@dataclass(frozen=True)
class RunRecord:
    """Metadata about the output of a successful run."""

    run_id: str
    request_id: int | None
    output_path: str
    backup_path: str
    days: list[str]
    row_count: int
    completed_at_epoch_millis: int


class RunLog:
    """Success records, partitioned by run id so that reusing an id overwrites its record."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = PartitionedTable(spark, path, RECORD_SCHEMA)

    def write(self, record: RunRecord) -> None:
        record_df = create_literal_df(
            self._records.spark, [asdict(record)], RECORD_SCHEMA.toDDL()
        )
        self._records.replace_partitions(record_df)

    def read(self) -> DataFrame:
        return self._records.read()

    def find(self, run_id: str) -> RunRecord | None:
        if not self._records.files.exists(self._records.folder(run_id)):
            return None
        return _first_record(self._records.read([run_id]))

    def newest_first(self) -> DataFrame:
        return self.read().orderBy("completed_at_epoch_millis", ascending=False)

    def latest(self) -> RunRecord | None:
        return _first_record(self.newest_first())

    def withdraw(self, run_id: str, archive_dir: str) -> None:
        """Remove a run's record from the log by moving it to `archive_dir`."""
        self._records.files.move(self._records.folder(run_id), archive_dir)


def _first_record(records: DataFrame) -> RunRecord | None:
    row = records.first()
    return RunRecord(**row.asDict()) if row else None
