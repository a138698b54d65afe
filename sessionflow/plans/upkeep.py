"""Incremental update and maintenance plans for the session table and its weekly report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.times import day_key, to_timestamp_ntz
from sessionflow.plans.inputs import (
    RELOAD,
    SHOP,
    load_export,
    create_session_table,
    shop_events,
    create_shop_table,
)
from sessionflow.plans.loads import EVENT_WITH_SESSION_COLUMNS
from sessionflow.reports.checks import compute_daily_control_totals
from sessionflow.reports.reloads import count_stale_session_rows
from sessionflow.runtime import materialize, new_work_path
from sessionflow.schema import DAY
from sessionflow.sources.datasets import read_dataset
from sessionflow.table.compact import compact, get_daily_file_stats
from sessionflow.table.incremental import append_month, merge_messages, repair_sessions
from sessionflow.table.weekly_report import (
    refresh_report,
    diff_reports,
    open_report_table,
)

FILES_PER_FRAGMENTED_DAY = 3


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recorded feed into the table and return it with corrected sessions."""
    table = create_shop_table(spark, data_dir)
    merge_messages(table, read_dataset(spark, data_dir, "feed_events"), "feed_events")
    return table.read().select(*EVENT_WITH_SESSION_COLUMNS)


def append_months_with_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main export incrementally, one UTC month at a time.

    Returns the event count and first gap per session and day.
    """
    table = create_session_table(spark)
    raw_events = read_dataset(spark, data_dir, SHOP)
    month_start = F.trunc(to_timestamp_ntz("event_second").cast("date"), "month")
    for (month,) in sorted(
        shop_events(spark, data_dir).select(month_start).distinct().collect()
    ):
        year_month = month.isoformat()[:7]
        # Filter on the raw string so Parquet predicate pushdown can skip the other months.
        month_events = raw_events.filter(F.col("event_time").startswith(year_month))
        append_month(table, month_events, month, f"month_{year_month}")

    # Among events in the same second, only the first has a gap other than 0.
    gap = F.col("gap_seconds")
    first_gap = F.min_by(gap, F.when(~gap.eqNullSafe(0), F.col("event_time_utc")))
    return (
        table.read()
        .groupBy("generated_session_id", DAY)
        .agg(F.count("*").alias("event_count"), first_gap.alias("first_gap_seconds"))
    )


def stored_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports and count the rows with stale session assignments per day."""
    table = create_shop_table(spark, data_dir)
    load_export(table, data_dir, RELOAD)
    return count_stale_session_rows(table.read(), table.rule)


def repair_stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports, repair the sessions split by the reload and return the table."""
    table = create_shop_table(spark, data_dir)
    if run := load_export(table, data_dir, RELOAD):
        repair_sessions(table, run.days[0], "repair")
    return table.read()


def refresh_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the weekly report after the reload and return it with each week's change type."""
    table = create_session_table(spark)
    report = open_report_table(spark, new_work_path(spark, "weekly-report"))
    if run := load_export(table, data_dir, SHOP):
        refresh_report(report, table, run)
    initial_report = materialize(report.read(), "first-report")
    if run := load_export(table, data_dir, RELOAD):
        refresh_report(report, table, run)
    return diff_reports(initial_report, report.read())


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main export as small files, then compact them.

    Returns each partition's control totals and its file counts before and after compaction.
    """
    table = create_session_table(spark)
    daily_counts = (
        shop_events(spark, data_dir)
        .groupBy(day_key("event_second", table.rule.zone))
        .count()
    )
    rows_per_small_file = daily_counts.agg(
        F.ceil(F.median("count") / FILES_PER_FRAGMENTED_DAY)
    ).first()[0]
    load_export(replace(table, rows_per_file=rows_per_small_file or 1), data_dir, SHOP)

    def get_file_counts(column_name: str) -> DataFrame:
        return get_daily_file_stats(table).select(
            DAY, F.col("file_count").alias(column_name)
        )

    files_before = materialize(get_file_counts("files_before"), "files-before")
    compact(table, run_id="compact")
    return (
        compute_daily_control_totals(table.read())
        .join(files_before, DAY)
        .join(get_file_counts("files_after"), DAY)
    )
