"""A materialized weekly report, refreshed incrementally by week from the session table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from sessionflow.functions.times import week_start
from sessionflow.operators.calendar import days_of_week
from sessionflow.reports.weekly import (
    WEEK,
    join_weekly_counts,
    count_weekly_sessions,
    count_weekly_users,
)
from sessionflow.runtime import Scratch
from sessionflow.schema import DAY, build_schema
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table.backup import (
    REVERTED_DIR,
    read_replaced_rows,
    read_reverted_rows,
)
from sessionflow.table.runs import RunRecord
from sessionflow.table.session_table import SessionTable

REPORT_SCHEMA = build_schema(
    wau_by_user_id=LongType(),
    wau_by_generated_session_id=LongType(),
    week_start_kst=DateType(),
)


def open_report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the user and session count table, partitioned by week so overwrites act as upserts."""
    return PartitionedTable(spark, path, REPORT_SCHEMA)


def refresh_report(
    report: PartitionedTable, table: SessionTable, run: RunRecord
) -> list[date]:
    """Recompute the weeks that a run, or reverting it, may have changed; return their Mondays.

    Weeks with no remaining rows are moved out of the report to its `_withdrawn` directory.
    """
    weeks = find_affected_weeks(table, run)
    with Scratch(table.spark, "weeks") as scratch:
        counts = scratch.save(compute_weekly_counts(table, weeks))
        report.replace_partitions(counts)
        empty_weeks = set(weeks).difference(
            week for (week,) in counts.select(WEEK).collect()
        )
    archive_dir = f"{report.path}/{REVERTED_DIR}"
    for week in set(map(str, empty_weeks)).intersection(report.partitions()):
        report.files.move(
            report.folder(week),
            f"{archive_dir}/{len(report.files.names(archive_dir))}/{week}",
        )
    return weeks


def find_affected_weeks(table: SessionTable, run: RunRecord) -> list[date]:
    """Return the weeks of a run's partitions and the start weeks of sessions it added or removed."""
    affected_rows = (
        table.read(run.days)
        .union(read_replaced_rows(table, run))
        .union(read_reverted_rows(table, run))
    )
    week_starts = F.array(week_start(DAY), week_start("session_start_time_kst"))
    return sorted(
        week
        for (week,) in affected_rows.select(F.explode(week_starts)).distinct().collect()
    )


def compute_weekly_counts(table: SessionTable, weeks: Collection[date]) -> DataFrame:
    """Compute user and session counts for the given weeks only.

    Users are counted from those weeks' partitions. If the partition where a session started was
    overwritten, the session may remain only in later ones, so those are searched by session start.
    """
    rows_in_weeks = table.read(day for week in weeks for day in days_of_week(week))
    candidate_rows = table.read(
        day for day in table.partitions() if day >= min(weeks).isoformat()
    )
    session_rows = candidate_rows.filter(
        week_start("session_start_time_kst").isin(list(weeks))
    )
    return join_weekly_counts(
        count_weekly_users(rows_in_weeks), count_weekly_sessions(session_rows)
    )


def diff_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current report with each week marked as inserted, updated or unchanged."""
    counts = F.struct("wau_by_user_id", "wau_by_generated_session_id")
    change_kind = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") != counts, "updated")
        .otherwise("unchanged")
    )
    return current.join(
        previous.select(WEEK, counts.alias("earlier")), WEEK, "left"
    ).select(
        WEEK,
        "wau_by_user_id",
        "wau_by_generated_session_id",
        change_kind.alias("change_kind"),
    )
