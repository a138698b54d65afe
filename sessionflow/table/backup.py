"""Back up replaced partitions and roll back runs from their backups.

A backup is complete once it has a manifest. While the run is replacing partitions, the manifest
is kept at the table root instead, where any later run will detect it.

Directory moves are not atomic on object stores, so partitions are copied before any is modified.
The original directories are moved next to the copy as they are replaced, and a run that succeeds
in a single attempt then deletes the copy; `read_replaced_rows` reads whichever is complete.
Append-only partitions are not copied: the appended message IDs are enough to roll them back.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from sessionflow.runtime import Scratch
from sessionflow.schema import DAY, SESSION_COLUMNS, STORED_SCHEMA
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table.catalog import sync_partitions
from sessionflow.table.errors import OutOfOrderError, UnfinishedRun
from sessionflow.table.history import invalidate_summaries
from sessionflow.table.runs import RunRecord
from sessionflow.table.session_table import SessionTable

BACKUP_DIR = "_backup"
MANIFEST_FILE = "_manifest.json"
UNFINISHED_MARKER = "_unfinished.json"
REVERTED_DIR = "_withdrawn"
COPY_DIR = "_copy"
ORIGINALS_KEPT_MARKER = "_originals_kept"
ADDED_ROWS_DIR = "_added"


@dataclass(frozen=True)
class Backup:
    """A snapshot of the partitions (`days`) affected by a run, taken before it modifies the table.

    `own_copy` is set only for the attempt that created the copy.
    """

    table: SessionTable
    run_id: str
    path: str
    days: list[str]
    own_copy: Scratch | None = None

    @property
    def added(self) -> PartitionedTable:
        """The message IDs that the run appends to partitions it does not replace."""
        return _open_partitioned_table(self.table, f"{self.path}/{ADDED_ROWS_DIR}")

    def take_in(self, day: str) -> None:
        """Move a partition into the backup. Retries store it separately, as it may not be the original."""
        self._move_out(day, self.path if self.own_copy else self._spare_folder())

    def close(self) -> None:
        """Mark the run as finished. The backup is retained."""
        self.table.files.move(
            f"{self.table.path}/{UNFINISHED_MARKER}", f"{self.path}/{MANIFEST_FILE}"
        )

    def drop_copy(self) -> None:
        """Delete the copy and use the original directories, if a single attempt moved them all."""
        if self.own_copy:
            self.table.files.create_text(f"{self.path}/{ORIGINALS_KEPT_MARKER}", "")
            self.own_copy.remove()

    def restore(self) -> None:
        """Restore the original partitions and move the run's output into the backup for inspection.

        If this fails partway, the run stays unfinished and the restore can be retried.
        """
        table = self.table
        reverted_dir = f"{self.path}/{REVERTED_DIR}"
        invalidate_summaries(table, min(self.days), self.path)
        with Scratch(table.spark, "restore", f"{table.path}/_staging") as staging:
            staging_table = PartitionedTable(
                table.spark, staging.path, STORED_SCHEMA, table.hive_timestamps
            )
            for source_table in (_saved(table, self.path), self._unextended()):
                if source_table.partitions():
                    staging_table.append(source_table.read())
            already_reverted = _open_partitioned_table(table, reverted_dir).partitions()
            for day in set(self.days).intersection(table.partitions()):
                self._move_out(
                    day,
                    self._spare_folder() if day in already_reverted else reverted_dir,
                )
            for day in staging_table.partitions():
                table.files.move(staging_table.folder(day), table.folder(day))
        if not table.partitions():
            table.withdraw_rule(reverted_dir)
        self.close()
        sync_partitions(table, self.days)

    def _move_out(self, day: str, target_dir: str) -> None:
        self.table.files.move(self.table.folder(day), f"{target_dir}/{DAY}={day}")

    def _spare_folder(self) -> str:
        retry_root = f"{self.path}/_retried"
        return f"{retry_root}/{len(self.table.files.names(retry_root))}"

    def _unextended(self) -> PartitionedTable:
        """Rebuild append-only partitions without the appended rows. Retries reuse the result."""
        table = self.table
        pre_append_table = _open_partitioned_table(
            self.table, f"{self.path}/_unextended"
        )
        appended_days = self.added.partitions()
        if appended_days and not table.files.exists(
            f"{pre_append_table.path}/{MANIFEST_FILE}"
        ):
            existing_df = table.read_stored(appended_days)
            pre_append_table.replace_partitions(
                existing_df.join(self.added.read(), "message_id", "left_anti")
            )
            table.files.create_text(
                f"{pre_append_table.path}/{MANIFEST_FILE}",
                json.dumps({"days": appended_days}),
            )
        return pre_append_table


def create_backup(
    table: SessionTable,
    run_id: str,
    days: Sequence[str],
    appended_df: DataFrame | None = None,
) -> Backup:
    """Copy the partitions in `days` being replaced, without a shuffle, and mark the run as started.

    `appended_df` holds the `message_id` and date of the new rows in append-only partitions.
    """
    path = table.next_attempt(BACKUP_DIR, run_id)
    appended_ids_table = _open_partitioned_table(table, f"{path}/{ADDED_ROWS_DIR}")
    backup_copy = None
    if appended_df is not None:
        appended_ids_table.append(appended_df.select("message_id", DAY))
    if (
        replaced_days := set(days)
        .intersection(table.partitions())
        .difference(appended_ids_table.partitions())
    ):
        backup_copy = Scratch(table.spark, COPY_DIR, path)
        # A restore rewrites these rows, so the compression codec need not match the table's.
        _open_partitioned_table(table, backup_copy.path).append(
            table.read_stored(replaced_days), compression="zstd"
        )
    invalidate_summaries(table, min(days), path)
    previous_record = table.runs.find(run_id)
    manifest = {
        "run_id": run_id,
        "folder": path.removeprefix(table.path),
        "days": list(days),
        "earlier_record": previous_record and asdict(previous_record),
    }
    table.files.make_folder(path)
    table.files.create_text(f"{table.path}/{UNFINISHED_MARKER}", json.dumps(manifest))
    return Backup(table, run_id, path, list(days), backup_copy)


def find_unfinished_backup(table: SessionTable, run_id: str) -> Backup | None:
    """Return this run's backup if an attempt was interrupted while replacing partitions.

    Raises `UnfinishedRun` if the interrupted attempt belongs to another run, since the table
    is then only partially updated.
    """
    marker_path = f"{table.path}/{UNFINISHED_MARKER}"
    if not table.files.exists(marker_path):
        return None
    manifest = json.loads(table.files.read_text(marker_path))
    backup = Backup(
        table, manifest["run_id"], table.path + manifest["folder"], manifest["days"]
    )
    record = table.runs.find(backup.run_id)
    if record and record.backup_path.endswith(manifest["folder"]):
        # The attempt already wrote its success record, so only the marker needs clearing.
        backup.close()
        return None
    if backup.run_id != run_id:
        raise UnfinishedRun(
            f"run {backup.run_id} is unfinished; rerun it or roll it back"
        )
    return backup


def roll_back(table: SessionTable, run_id: str) -> bool:
    """Roll back an unfinished run. Return whether there was anything to roll back."""
    backup = find_unfinished_backup(table, run_id)
    if backup:
        backup.restore()
    return backup is not None


def revert(table: SessionTable, run_id: str) -> RunRecord:
    """Revert the latest successful run (e.g. after a bad export) and return its record.

    Partitions and success records are restored to their previous state, so earlier runs can be
    reverted in turn. The run is first marked as unfinished again, so `roll_back` can complete an
    interrupted revert.
    """
    if find_unfinished_backup(table, run_id):
        raise UnfinishedRun(f"run {run_id} is unfinished; roll it back")
    record = table.runs.latest()
    if record is None or record.run_id != run_id:
        raise OutOfOrderError(f"run {run_id} is not the table's latest")
    manifest_path = f"{_resolve_backup_path(table, record)}/{MANIFEST_FILE}"
    previous_record = json.loads(table.files.read_text(manifest_path))["earlier_record"]
    table.files.move(manifest_path, f"{table.path}/{UNFINISHED_MARKER}")
    if previous_record:
        table.runs.write(RunRecord(**previous_record))
    else:
        table.runs.withdraw(
            run_id, f"{_resolve_backup_path(table, record)}/{REVERTED_DIR}/_record"
        )
    roll_back(table, run_id)
    return record


def read_backup(table: SessionTable, run_id: str) -> DataFrame:
    """Read the rows replaced by the latest successful run with this ID."""
    record = table.runs.find(run_id)
    if record is None:
        raise FileNotFoundError(f"run {run_id} has no success record in {table.path}")
    return read_replaced_rows(table, record)


def read_replaced_rows(table: SessionTable, record: RunRecord) -> DataFrame:
    """Read the rows replaced by a successful run."""
    return (
        _saved(table, _resolve_backup_path(table, record))
        .read()
        .select(*SESSION_COLUMNS)
    )


def read_reverted_rows(table: SessionTable, record: RunRecord) -> DataFrame:
    """Read a run's partitions as they were before its revert. Empty if it was not reverted."""
    reverted_table = _open_partitioned_table(
        table, f"{_resolve_backup_path(table, record)}/{REVERTED_DIR}"
    )
    return reverted_table.read().select(*SESSION_COLUMNS)


def list_expired_backups(table: SessionTable, keep_runs: int) -> list[str]:
    """List the backup directories that are not needed to revert the latest `keep_runs` run IDs.

    They contain data published by earlier runs, so deleting them is left to the table owner.
    """
    retained_run_ids = {
        row.run_id for row in table.runs.newest_first().limit(keep_runs).collect()
    }
    if table.files.exists(marker_path := f"{table.path}/{UNFINISHED_MARKER}"):
        retained_run_ids.add(json.loads(table.files.read_text(marker_path))["run_id"])
    backup_root = f"{table.location}/{BACKUP_DIR}"
    names = table.files.names(backup_root)
    return [
        f"{backup_root}/{name}"
        for name in names
        if name.removeprefix("run_id=") not in retained_run_ids
    ]


def _saved(table: SessionTable, backup_path: str) -> PartitionedTable:
    """Open a backup's replaced partitions: the originals if complete, otherwise the copy."""
    names = table.files.names(backup_path)
    copy_dirs = [
        name
        for name in names
        if name.startswith(COPY_DIR) and ORIGINALS_KEPT_MARKER not in names
    ]
    return _open_partitioned_table(table, "/".join([backup_path, *copy_dirs]))


def _open_partitioned_table(table: SessionTable, path: str) -> PartitionedTable:
    return PartitionedTable(table.spark, path, STORED_SCHEMA)


def _resolve_backup_path(table: SessionTable, record: RunRecord) -> str:
    """Return a run's backup path, even if the table has since been copied or moved."""
    backup_path = f"{table.path}/{BACKUP_DIR}/{record.backup_path.rpartition(f'/{BACKUP_DIR}/')[2]}"
    if not table.files.exists(backup_path):
        raise FileNotFoundError(
            f"the backup of run {record.run_id} is gone from {backup_path}"
        )
    return backup_path
