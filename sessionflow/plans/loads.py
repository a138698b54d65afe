"""Plans that load exports into the session table and inspect the results."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.times import to_timestamp_ntz
from sessionflow.operators.calendar import days_of_week, week_start_of
from sessionflow.plans.inputs import (
    RELOAD,
    SHOP,
    prepare_csv_exports,
    load_export,
    create_session_table,
    register_with_unique_name,
    create_shop_table,
)
from sessionflow.reports.checks import compute_daily_time_ranges, count_rows_per_day
from sessionflow.reports.previews import get_first_events
from sessionflow.schema import DAY, EVENT_COLUMNS
from sessionflow.sources import event_csv
from sessionflow.sources.datasets import create_literal_df, read_dataset
from sessionflow.sources.files import FileSystem
from sessionflow.table import catalog, hive
from sessionflow.table.backup import read_replaced_rows
from sessionflow.table.load import load_csv, dry_run_load
from sessionflow.table.requests import validate_requests, run_requests

log = logging.getLogger(__name__)

EVENT_WITH_SESSION_COLUMNS = (*EVENT_COLUMNS, "generated_session_id", DAY)


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports as typed events with source file names, keeping malformed rows."""
    return event_csv.read_event_csv(
        spark, [prepare_csv_exports(spark, data_dir)], with_file_name=True
    )


def load_sessions_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV exports in one run and return the published session table."""
    table = create_session_table(spark)
    load_csv(table, [prepare_csv_exports(spark, data_dir)])
    return table.read()


def reload_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the day partitions present in the reload export and return the table."""
    table = create_shop_table(spark, data_dir)
    load_export(table, data_dir, RELOAD)
    return table.read().select(*EVENT_WITH_SESSION_COLUMNS)


def backup_replaced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reload and return the overwritten rows from its backup."""
    table = create_shop_table(spark, data_dir)
    run = load_export(table, data_dir, RELOAD)
    replaced_rows = read_replaced_rows(table, run) if run else table.read([])
    return replaced_rows.select(*EVENT_WITH_SESSION_COLUMNS)


def staged_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the reload and report the partitions it would create, replace or shrink."""
    return dry_run_load(
        create_shop_table(spark, data_dir),
        read_dataset(spark, data_dir, RELOAD),
        RELOAD,
    )


def read_week_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the last complete week's partitions, identified from their directory names."""
    table = create_shop_table(spark, data_dir)
    days = table.partitions()
    if days:
        days = days_of_week(
            week_start_of(date.fromisoformat(days[-1])) - timedelta(weeks=1)
        )
    return table.read(days).select(*EVENT_WITH_SESSION_COLUMNS)


def register_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the table and query it by name for each partition's time range and row count."""
    table_name = register_with_unique_name(create_shop_table(spark, data_dir)).name
    time_ranges = compute_daily_time_ranges(spark.table(table_name))
    return (
        catalog.list_partitions(spark, table_name)
        .join(time_ranges, DAY, "left")
        .drop(DAY)
    )


def publish_hive_table(
    spark: SparkSession, data_dir: str, ddl_path: str | None = None
) -> DataFrame:
    """Publish a Hive-compatible table and read it back with timestamps rendered in UTC.

    The HiveQL DDL is written to a new file at `ddl_path`, which defaults to a file under the
    table directory. The path is logged.
    """
    table = replace(create_session_table(spark), hive_timestamps=True)
    load_export(table, data_dir, SHOP)
    hive.validate_file_schema(table)
    ddl_path = ddl_path or f"{table.path}/_declare.hql"
    FileSystem(spark, ddl_path).create_text(
        ddl_path, hive.build_hive_ddl(table.location)
    )
    log.info("the script that declares the table is %s", ddl_path)
    timestamp_columns = [
        field.name
        for field in hive.HIVE_SCHEMA
        if field.dataType.typeName() == "timestamp"
    ]
    utc_columns = (
        to_timestamp_ntz(F.unix_seconds(name)).alias(name) for name in timestamp_columns
    )
    return hive.read_with_hive_schema(table).select(
        "user_id", *utc_columns, "generated_session_id", DAY
    )


def partition_check(
    spark: SparkSession, data_dir: str, preview: str | None = None
) -> DataFrame:
    """Count the rows in each catalog partition as a post-load check.

    The first 20 events by user and time are written to a new directory at `preview`, which
    defaults to a subdirectory of the table. The path is logged.
    """
    table = register_with_unique_name(create_shop_table(spark, data_dir))
    stored_events = spark.table(table.name)
    preview = preview or f"{table.path}/_first_events"
    get_first_events(stored_events).write.parquet(preview)
    log.info("the first events are in %s", preview)
    partitions = catalog.list_partitions(spark, table.name).select(DAY)
    return (
        partitions.join(count_rows_per_day(stored_events), DAY, "left")
        .fillna(0)
        .orderBy(DAY)
    )


def recover_new_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reload on a registered table and list its partitions, flagging new ones."""
    table = register_with_unique_name(create_shop_table(spark, data_dir))
    newly_added = (~F.col(DAY).isin(table.partitions())).alias("newly_added")
    load_export(table, data_dir, RELOAD)
    partitions = catalog.list_partitions(spark, table.name).select(DAY, newly_added)
    return partitions.join(count_rows_per_day(spark.table(table.name)), DAY, "left")


def validate_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load request's row count, invalid row counts and validation result."""
    return validate_requests(*_read_requests_and_deliveries(spark, data_dir))


def replay_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests on one table and return each partition's last writer and counts."""
    table = create_session_table(spark)
    runs = run_requests(table, *_read_requests_and_deliveries(spark, data_dir))
    # Reusing a run id overwrites its record, so the run log alone cannot identify every
    # partition's last writer.
    last_writer_by_day = {
        day: {DAY: day, "request_id": run.request_id, "run_id": run.run_id}
        for run in runs
        for day in run.days
    }
    last_writers = create_literal_df(
        spark,
        last_writer_by_day.values(),
        f"{DAY} string, request_id bigint, run_id string",
    )
    aggregations = [
        F.count("*").alias("row_count"),
        F.sum("is_new_session").alias("sessions_started"),
    ]
    return last_writers.join(table.read().groupBy(DAY).agg(*aggregations), DAY, "right")


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests on one table and return its log of successful runs."""
    table = create_session_table(spark)
    run_requests(table, *_read_requests_and_deliveries(spark, data_dir))
    partitions_column = F.array_join("days", ",").alias("partitions")
    return table.runs.read().select(
        "run_id",
        "request_id",
        partitions_column,
        "output_path",
        "completed_at_epoch_millis",
    )


def _read_requests_and_deliveries(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("load_requests", "delivery_events")
    ]
