"""Storage layout of a session table.

    <path>/event_date_kst=<day>/           events for one local day
    <path>/_staging/run_id=<id>-<token>/   staged batch awaiting commit
    <path>/_backup/run_id=<id>/<n>/        partitions replaced by a run
    <path>/_quarantine/run_id=<id>/<n>/    rows quarantined by a run
    <path>/_runs/run_id=<id>/              success records
    <path>/_history/<day>/                 each user's last event before a day
    <path>/_rule.json                      session gap and time zone
    <path>/_hive_timestamps                present if timestamps use the Hive-compatible format
    <path>/_unfinished.json                present while a run is replacing partitions

Spark and Hive skip names that start with an underscore, so scans see only the daily partitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionflow.functions.times import to_epoch_seconds
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY, EVENT_COLUMNS, SESSION_SCHEMA, STORED_SCHEMA
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table.errors import RuleMismatchError
from sessionflow.table.runs import RunLog

# About 100 MB of Parquet.
ROWS_PER_FILE = 2_000_000
SUMMARY_DAYS = 14
RULE_FILE = "_rule.json"
HIVE_MARKER = "_hive_timestamps"


@dataclass(frozen=True, kw_only=True)
class SessionTable(PartitionedTable):
    """A single-writer session table. If `name` is set, loads keep its catalog entry in sync.

    A load runs one task per output file and writes about `rows_per_file` rows to each.
    Incremental jobs summarize older days once they would have to read `summary_days` of them.
    """

    schema: StructType = field(default=SESSION_SCHEMA, init=False, repr=False)
    rule: SessionRule = DEFAULT_RULE
    name: str | None = None
    rows_per_file: int = ROWS_PER_FILE
    summary_days: int = SUMMARY_DAYS

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SessionTable:
        """Open the table at `path` with its stored session rule and timestamp format, if any."""
        table = cls(spark, path)
        hive_timestamps = table.files.exists(f"{path}/{HIVE_MARKER}")
        return replace(
            table,
            rule=table._stored_rule() or table.rule,
            hive_timestamps=hive_timestamps,
        )

    def check_rule(self) -> None:
        """Raise if the session gap, time zone or timestamp format differs from the stored one."""
        stored_rule = self._stored_rule()
        if stored_rule not in (None, self.rule):
            raise RuleMismatchError(f"the table follows {stored_rule}, not {self.rule}")
        if (
            stored_rule
            and self.files.exists(f"{self.path}/{HIVE_MARKER}") != self.hive_timestamps
        ):
            raise RuleMismatchError("the table stores its times in another form")

    def store_rule(self) -> None:
        if self.hive_timestamps:
            self.files.make_folder(f"{self.path}/{HIVE_MARKER}")
        if not self.files.exists(self._rule_path):
            self.files.create_text(self._rule_path, json.dumps(asdict(self.rule)))

    def withdraw_rule(self, archive_dir: str) -> None:
        """Move the stored rule to `archive_dir` so an emptied table can use a different rule."""
        for name in {RULE_FILE, HIVE_MARKER}.intersection(self.files.names(self.path)):
            self.files.move(f"{self.path}/{name}", f"{archive_dir}/{name}")

    def _stored_rule(self) -> SessionRule | None:
        if not self.files.exists(self._rule_path):
            return None
        return SessionRule(**json.loads(self.files.read_text(self._rule_path)))

    @property
    def _rule_path(self) -> str:
        return f"{self.path}/{RULE_FILE}"

    @property
    def location(self) -> str:
        return self.files.qualify(self.path)

    @property
    def runs(self) -> RunLog:
        return RunLog(self.spark, f"{self.path}/_runs")

    def read_stored(self, days: Iterable[str] | None = None) -> DataFrame:
        """Like `read`, but include the hidden `message_id` for jobs that rewrite stored rows."""
        return PartitionedTable(self.spark, self.path, STORED_SCHEMA).read(days)

    def events(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read stored rows as events with `event_second`, the input format for reports."""
        event_second = to_epoch_seconds("event_time_utc").alias("event_second")
        return self.read(days).select(*EVENT_COLUMNS, event_second)

    def attempts(self, subdir: str, run_id: str) -> list[str]:
        """List a run's attempt directories under `_backup` or `_quarantine`, oldest first."""
        run_dir = f"{self.path}/{subdir}/run_id={run_id}"
        return [
            f"{run_dir}/{name}" for name in self.files.names(run_dir) if name.isdigit()
        ]

    def next_attempt(self, subdir: str, run_id: str) -> str:
        """Return the path for a run's next attempt, so that reusing its id overwrites nothing."""
        attempt_number = 1 + max(
            (int(path[-6:]) for path in self.attempts(subdir, run_id)), default=0
        )
        return f"{self.path}/{subdir}/run_id={run_id}/{attempt_number:06d}"


def touched_days(batch: DataFrame) -> list[str]:
    """Return a batch's distinct day keys, sorted. Only one row per calendar day is collected."""
    return sorted(row[DAY] for row in batch.select(DAY).dropna().distinct().collect())
