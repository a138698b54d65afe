"""Publish a sessionized batch: stage, validate, back up, overwrite day partitions, record the run.

The table is not modified until the batch is fully staged and the backup is complete. A run that
fails after that is rolled back; a killed run can be retried with the same run ID. Readers may see
a mix of old and new partitions while a run is overwriting them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sessionflow.reports.checks import load_effects, count_rows_per_day
from sessionflow.runtime import Scratch, settings
from sessionflow.schema import DAY, SESSION_SCHEMA, STORED_SCHEMA
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table.backup import (
    Backup,
    roll_back,
    create_backup,
    find_unfinished_backup,
)
from sessionflow.table.catalog import sync_partitions
from sessionflow.table.errors import CheckFailed, EmptyBatchError, InvalidEventTimeError
from sessionflow.table.quarantine import quarantine_folder, record_empty_quarantine
from sessionflow.table.runs import RunRecord, now_millis, resolve_run_id
from sessionflow.table.session_table import SessionTable

# Validates the table after its partitions are replaced. Raising an exception rolls back the load.
VerificationCallback = Callable[[SessionTable], None]

# Spark sorts each task's rows by day before writing unless concurrent output writers are enabled.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


class PublishAttempt:
    """A single attempt to stage and `commit` a batch. A dry run stops after staging."""

    def __init__(self, table: SessionTable, run_id: str | None = None) -> None:
        table.check_rule()
        self.table = table
        self.run_id = resolve_run_id(run_id)
        self.day_rows: dict[str, int] = {}
        self.extended: set[str] = set()
        self._earlier_backup = find_unfinished_backup(table, self.run_id)
        self._staging = Scratch(
            table.spark, f"run_id={self.run_id}", f"{table.path}/_staging"
        )
        self._invalid = f"{self._staging.path}/_invalid"
        self.staged = PartitionedTable(
            table.spark, self._staging.path, SESSION_SCHEMA, table.hive_timestamps
        )

    def __enter__(self) -> PublishAttempt:
        return self

    def __exit__(self, *_: object) -> None:
        self._staging.remove()

    @property
    def days(self) -> list[str]:
        return sorted(self.day_rows)

    def set_aside(self, invalid_df: DataFrame) -> None:
        """Stage rows with invalid event times for quarantine before any partition is replaced."""
        invalid_df.hint("rebalance").write.parquet(self._invalid)

    def stage(self, batch_df: DataFrame, append_days: Collection[str] = ()) -> None:
        """Write sessionized rows to staging and validate the staged files against the input.

        The batch is computed once: its row count and days are observed during the write. For
        `append_days`, it contains only new messages, which are appended to the existing partitions.
        """
        self.extended = set(append_days).intersection(self.table.partitions())
        observation = Observation()
        self._write(
            self.staged.clustered(batch_df).observe(
                observation,
                F.count("*").alias("rows"),
                F.count_if(F.col(DAY).isNull()).alias("undated"),
                F.collect_set(DAY).alias("days"),
            )
        )
        metrics = observation.get
        if not metrics.get("rows"):
            raise EmptyBatchError("the batch has no rows to publish")
        if metrics["undated"]:
            raise InvalidEventTimeError(
                f"{metrics['undated']} rows of the batch have no valid time"
            )
        self.day_rows = self._count_staged(metrics["days"], metrics["rows"])

    def stage_files(
        self, partitioned_df: DataFrame, row_counts: Mapping[str | None, int]
    ) -> None:
        """Like `stage`, for rows already counted by day and partitioned to match the output files.

        Rows with a null day, counted under None, are written with the rest and then moved to the
        invalid-rows directory.
        """
        with settings(partitioned_df.sparkSession, UNSORTED_WRITE_CONF):
            self._write(partitioned_df)
        if self._count_staged(row_counts, sum(row_counts.values())) != row_counts:
            raise CheckFailed(
                "the staged days do not have the expected numbers of rows"
            )
        if None in row_counts:
            self.table.files.move(self.staged.folder(None), self._invalid)
        self.day_rows = {day: count for day, count in row_counts.items() if day}

    def _write(self, rows: DataFrame) -> None:
        schema = STORED_SCHEMA if "message_id" in rows.columns else SESSION_SCHEMA
        self.staged = replace(self.staged, schema=schema)
        self.staged.append(rows.select(schema.names))

    def _count_staged(
        self, days: Collection[str | None], total: int
    ) -> dict[str | None, int]:
        """Return staged row counts per day, validated against the expected days and total."""
        counts = dict(count_rows_per_day(self.staged.read()).collect())
        if missing := sorted(map(str, set(days).difference(counts))):
            raise CheckFailed(
                f"days missing from the staged files: {', '.join(missing)}"
            )
        if sum(counts.values()) != total:
            raise CheckFailed(
                f"staged {sum(counts.values())} of the batch's {total} rows"
            )
        return counts

    def effects(self) -> DataFrame:
        """Report which day partitions the staged batch would create, replace or shrink."""
        return load_effects(self.staged.read(), self.table.read(self.days))

    def back_up(self) -> Backup:
        """Create the backup. A matching retry reuses the original, which has the pre-load state."""
        previous, self._earlier_backup = self._earlier_backup, None
        append_days = sorted(self.extended)
        if previous and (previous.days, previous.added.partitions()) == (
            self.days,
            append_days,
        ):
            return previous
        if previous:
            previous.restore()
        appended_df = self.staged.read(append_days) if append_days else None
        return create_backup(self.table, self.run_id, self.days, appended_df)

    def replace_days(self, backup: Backup, days: Sequence[str]) -> None:
        """Move staged files into the table unchanged, and replaced partitions into the backup."""
        table = self.table
        fs = self.table.files
        existing_days = set(self.table.partitions())
        for day in days:
            staged_dir = self.staged.folder(day)
            target_dir = table.folder(day)
            if day in self.extended:
                for name in fs.names(staged_dir):
                    fs.move(f"{staged_dir}/{name}", f"{target_dir}/{name}")
                continue
            if day in existing_days:
                backup.take_in(day)
            fs.move(staged_dir, target_dir)

    def record(self, backup: Backup, request_id: int | None = None) -> RunRecord:
        """Write the success record, after which the run is no longer rolled back."""
        record = RunRecord(
            run_id=self.run_id,
            request_id=request_id,
            output_path=self.table.location,
            backup_path=self.table.files.qualify(backup.path),
            days=self.days,
            row_count=sum(self.day_rows.values()),
            completed_at_epoch_millis=now_millis(),
        )
        self.table.runs.write(record)
        return record

    def commit(
        self, request_id: int | None = None, verify: VerificationCallback | None = None
    ) -> RunRecord:
        """Commit the staged partitions to the table. On failure, roll back and re-raise."""
        if self.table.files.exists(self._invalid):
            quarantine_folder(self.table, self._invalid, self.run_id)
        else:
            record_empty_quarantine(self.table, self.run_id)
        backup = self.back_up()
        try:
            self.replace_days(backup, self.days)
            sync_partitions(self.table, self.days)
            if verify:
                verify(self.table)
            self.table.store_rule()
            record = self.record(backup, request_id)
        except Exception:
            roll_back(self.table, self.run_id)
            raise
        backup.close()
        backup.drop_copy()
        return record


def publish(
    table: SessionTable,
    batch_df: DataFrame,
    run_id: str | None = None,
    *,
    request_id: int | None = None,
    verify: VerificationCallback | None = None,
) -> RunRecord:
    """Overwrite each day partition in the sessionized `batch_df`, leaving the others unchanged."""
    with PublishAttempt(table, run_id) as attempt:
        attempt.stage(batch_df)
        return attempt.commit(request_id, verify)
