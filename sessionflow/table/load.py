"""Batch load job: sessionize raw events and publish them as daily partitions of the session table.

The first scan reads only users and event times, producing activity slots and per-day row counts.
The second shuffles full rows once, to the tasks that assign their sessions and write them. CSV is
not columnar, so it is parsed once into Parquet, which both scans read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.layout import plan_files
from sessionflow.operators.sessionize import sessionize_from_slots
from sessionflow.operators.slots import aggregate_activity_slots, slot_local_date
from sessionflow.operators.timing import with_event_second
from sessionflow.reports.weekly import WEEK, weekly_report
from sessionflow.runtime import Scratch, materialize
from sessionflow.schema import EVENT_COLUMNS
from sessionflow.sources.event_csv import read_event_csv
from sessionflow.table import catalog
from sessionflow.table.errors import CheckFailed, EmptyBatchError, InvalidEventTimeError
from sessionflow.table.publish import PublishAttempt, VerificationCallback
from sessionflow.table.runs import RunRecord
from sessionflow.table.session_table import SessionTable

MIN_FILE_ROWS = 20_000


def load_csv(
    table: SessionTable,
    input_paths: Sequence[str],
    run_id: str | None = None,
    *,
    header: bool = True,
    strict: bool = False,
) -> RunRecord:
    """Load CSV exports as a single batch; see `load_events`."""
    with staged_csv(
        table, input_paths, run_id, header=header, strict=strict
    ) as publication:
        return publication.commit()


@contextmanager
def staged_csv(
    table: SessionTable,
    input_paths: Sequence[str],
    run_id: str | None = None,
    *,
    header: bool = True,
    strict: bool = False,
) -> Iterator[PublishAttempt]:
    """Read CSV exports once, save rows with invalid times for quarantine, and stage the rest."""
    events = prepare_export_events(read_event_csv(table.spark, input_paths, header))
    has_invalid_time = F.col("event_second").isNull()
    with PublishAttempt(table, run_id) as publication:
        with Scratch(table.spark, "parsed") as scratch:
            events, metrics = scratch.save_measured(
                events, invalid=F.count_if(has_invalid_time)
            )
            if metrics.get("invalid"):
                if strict:
                    raise InvalidEventTimeError(
                        f"{metrics['invalid']} rows of the batch have no valid time"
                    )
                publication.set_aside(
                    events.filter(has_invalid_time).drop("event_second")
                )
            stage_events(publication, events.filter(~has_invalid_time))
        yield publication


def load_events(
    table: SessionTable,
    raw_events: DataFrame,
    run_id: str | None = None,
    *,
    strict: bool = False,
    request_id: int | None = None,
    verify: VerificationCallback | None = None,
) -> RunRecord:
    """Sessionize `raw_events` in isolation and overwrite each local-day partition they fall in.

    A batch should therefore contain complete local days; use `append_month` or `merge_messages`
    for partial days. Rows with invalid event times are quarantined before anything is published.
    With `strict`, any such row causes the whole batch to be rejected.
    """
    with PublishAttempt(table, run_id) as publication:
        stage_events(publication, prepare_export_events(raw_events), strict=strict)
        return publication.commit(request_id, verify)


def load_and_report(
    table: SessionTable,
    input_paths: Sequence[str],
    name: str = catalog.DEFAULT_TABLE_NAME,
    run_id: str | None = None,
    *,
    header: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Load CSV exports, register the table, and query weekly users and sessions via the catalog."""
    run = load_csv(table, input_paths, run_id, header=header, strict=strict)
    if table.runs.find(run.run_id) != run:
        raise CheckFailed(f"run {run.run_id} left no success record")
    catalog.register(table, name)
    return weekly_report(table.spark.table(name)).orderBy(WEEK)


def dry_run_load(
    table: SessionTable, raw_events: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Stage and validate a batch without publishing it, and report its effect on each partition."""
    with PublishAttempt(table, run_id) as publication:
        stage_events(publication, prepare_export_events(raw_events))
        return materialize(publication.effects(), "load-effects")


def prepare_export_events(raw_events: DataFrame) -> DataFrame:
    """Select the nine export columns and add `event_second`, which is null for invalid times."""
    return with_event_second(raw_events.select(*EVENT_COLUMNS))


def stage_events(
    publication: PublishAttempt,
    events: DataFrame,
    *,
    strict: bool = False,
    carry: DataFrame | None = None,
) -> None:
    """Sessionize and stage events, rejecting invalid batches after the first, column-pruned scan."""
    table = publication.table
    with Scratch(table.spark, "slots") as scratch:
        slots = scratch.save(aggregate_activity_slots(events, table.rule))
        stage_from_slots(publication, events, slots, strict=strict, carry=carry)


def stage_from_slots(
    publication: PublishAttempt,
    events: DataFrame,
    slots: DataFrame,
    *,
    strict: bool = False,
    carry: DataFrame | None = None,
    tie_breakers: Sequence[str] | None = None,
    skipped_days: Collection[str] = (),
) -> None:
    """Like `stage_events`, but use activity slots that the caller has already materialized.

    Slots in `skipped_days` still count towards sessions, but `events` may omit those days.
    """
    table = publication.table
    rule = publication.table.rule
    day_stats_df = slots.groupBy(slot_local_date(rule).cast("string").alias("day")).agg(
        F.sum("event_count").alias("rows"), F.max("event_count").alias("fullest_slot")
    )
    day_stats = [row for row in day_stats_df.collect() if row.day not in skipped_days]
    counts_by_day = {row.day: row.rows for row in day_stats}
    if strict and None in counts_by_day:
        raise InvalidEventTimeError(
            f"{counts_by_day[None]} rows of the batch have no valid time"
        )
    if not any(counts_by_day):
        raise EmptyBatchError("the batch has no rows to publish")

    # Use smaller files for small batches to preserve parallelism.
    rows_per_core = (
        sum(counts_by_day.values()) // table.spark.sparkContext.defaultParallelism
    )
    rows_per_file = min(table.rows_per_file, max(rows_per_core, MIN_FILE_ROWS))
    has_skewed_slot = max(row.fullest_slot for row in day_stats) > rows_per_file
    sessionized_rows = sessionize_from_slots(
        events,
        slots,
        rule,
        tie_breakers=tie_breakers,
        carry=carry,
        crowded_slot_events=rows_per_file if has_skewed_slot else None,
        layout=plan_files(counts_by_day, rows_per_file),
    )
    publication.stage_files(sessionized_rows, counts_by_day)
