"""Recovery drills that inject load failures on real data and report the resulting table state."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.timing import timed
from sessionflow.plans.inputs import RELOAD, load_export, create_shop_table
from sessionflow.reports.checks import (
    compute_daily_control_totals,
    get_affected_days,
    count_rows_per_day,
)
from sessionflow.schema import DAY
from sessionflow.sources.datasets import read_dataset
from sessionflow.table.backup import read_replaced_rows, revert
from sessionflow.table.errors import CheckFailed, EmptyBatchError
from sessionflow.table.load import prepare_export_events, load_events, stage_events
from sessionflow.table.publish import PublishAttempt
from sessionflow.table.session_table import SessionTable

log = logging.getLogger(__name__)


def rollback_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a rollback after the reload overwrites its partitions.

    Returns each partition's outcome and control totals.
    """

    def fail_verification(_: SessionTable) -> None:
        raise CheckFailed("the drill rejects every load")

    table = create_shop_table(spark, data_dir)
    reload_events = read_dataset(spark, data_dir, RELOAD)
    was_published = F.col(DAY).isin(table.partitions())
    try:
        load_events(table, reload_events, RELOAD, verify=fail_verification)
    except (CheckFailed, EmptyBatchError) as exc:
        log.warning("run %s failed and left the table as it was: %s", RELOAD, exc)

    return (
        get_affected_days(timed(reload_events), table.rule)
        .withColumn("outcome", F.when(was_published, "restored").otherwise("removed"))
        .join(compute_daily_control_totals(table.read()), DAY, "full")
        .fillna("untouched", ["outcome"])
        .fillna(0)
    )


def restart_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the reload after it overwrites half of its partitions, then rerun it.

    Returns daily counts for the table and the backup.
    """
    table = create_shop_table(spark, data_dir)
    with suppress(EmptyBatchError):
        _simulate_interrupted_load(table, read_dataset(spark, data_dir, RELOAD), RELOAD)
    run = load_export(table, data_dir, RELOAD)
    backup_counts = count_rows_per_day(
        read_replaced_rows(table, run) if run else table.read([]), "backup_rows"
    )
    return (
        compute_daily_control_totals(table.read())
        .drop("price_sum")
        .join(backup_counts, DAY, "left")
        .fillna(0)
    )


def revert_finished_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reload, revert it from its backup and return the restored table."""
    table = create_shop_table(spark, data_dir)
    if run := load_export(table, data_dir, RELOAD):
        revert(table, run.run_id)
    return table.read()


def _simulate_interrupted_load(
    table: SessionTable, raw_events: DataFrame, run_id: str
) -> None:
    """Simulate a load killed halfway through publishing, with no rollback or cleanup."""
    attempt = PublishAttempt(table, run_id)
    stage_events(attempt, prepare_export_events(raw_events))
    attempt.replace_days(
        attempt.back_up(), attempt.days[: (len(attempt.days) + 1) // 2]
    )
