"""Load, maintain and report on a session table from the command line."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionflow.analyses import ANALYSES
from sessionflow.operators.timing import timed
from sessionflow.plans import available_plans
from sessionflow.reports import previews
from sessionflow.reports.checks import count_rows_per_day
from sessionflow.reports.quality import null_key_audit
from sessionflow.reports.weekly import WEEK, weekly_report
from sessionflow.runtime import Scratch, session_builder
from sessionflow.schema import DAY, FEED_SCHEMA
from sessionflow.sources.event_csv import read_event_csv
from sessionflow.streaming.feed import read_feed
from sessionflow.streaming.upserts import start_session_table
from sessionflow.table import catalog, hive
from sessionflow.table.backup import list_expired_backups, revert, roll_back
from sessionflow.table.compact import TARGET_FILE_BYTES, compact
from sessionflow.table.errors import CheckFailed, LoadRefused, UnfinishedRun
from sessionflow.table.incremental import append_month, merge_messages, repair_sessions
from sessionflow.table.inspection import inspect_table
from sessionflow.table.load import staged_csv
from sessionflow.table.runs import RunRecord
from sessionflow.table.session_table import SessionTable
from sessionflow.table.weekly_report import refresh_report, open_report_table

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, with the reason on standard error, if a run is refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("sessionflow").setLevel(logging.INFO)
    builder = session_builder().enableHiveSupport() if args.hive else session_builder()
    try:
        args.command(builder.getOrCreate(), args)
    except (LoadRefused, UnfinishedRun, CheckFailed, FileNotFoundError) as failure:
        print(f"error: {failure}", file=sys.stderr)
        return 1
    return 0


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Count the missing and invalid times and the missing users of CSV exports."""
    _show_all_rows(null_key_audit(read_event_csv(spark, args.input)))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports, wholly replacing each local day that they have rows for."""
    table = (
        _get_table_by_path(spark, args)
        if args.dry_run
        else _get_target_table(spark, args)
    )
    if args.debug:
        raw = read_event_csv(spark, args.input)
        raw.printSchema()
        _show_all_rows(previews.stage_previews(raw, table.rule))
        opening = previews.sessionize_first_events(
            timed(raw), previews.TRACE_EVENT_LIMIT, table.rule
        )
        _show_all_rows(previews.session_trace(opening))
    with staged_csv(table, args.input, args.run_id, strict=args.strict) as publication:
        if args.dry_run:
            _show_all_rows(publication.effects().orderBy(DAY))
        else:
            _print_run_summary(publication.commit())


def _append(spark: SparkSession, args: Arguments) -> None:
    """Add one UTC month of CSV exports, continuing the stored sessions."""
    table = _get_target_table(spark, args)
    raw = read_event_csv(spark, args.input)
    with Scratch(spark, "parsed") as scratch:
        _print_run_summary(
            append_month(table, scratch.save(raw), args.month, args.run_id)
        )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge Parquet files of feed messages, correcting the sessions that they change."""
    table = _get_target_table(spark, args)
    messages = spark.read.schema(FEED_SCHEMA).parquet(*args.input)
    _print_run_summary(merge_messages(table, messages, args.run_id))


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep the table current from the folder in which feed messages land."""
    feed = read_feed(spark, args.feed)
    every = 0 if args.once else args.every_seconds
    query = start_session_table(
        feed, _get_target_table(spark, args), args.checkpoint, every
    )
    try:
        if args.once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Rejoin and renumber the sessions that separate loads have cut."""
    table = _get_target_table(spark, args)
    _print_run_summary(repair_sessions(table, args.from_day, args.run_id))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite days of many small files into few large ones."""
    table = _get_target_table(spark, args)
    _print_run_summary(compact(table, args.target_bytes, args.run_id))


def _rollback(spark: SparkSession, args: Arguments) -> None:
    """Undo a run that was killed while it replaced days."""
    table = _get_target_table(spark, args)
    print("rolled back" if roll_back(table, args.run_id) else "nothing to roll back")


def _revert(spark: SparkSession, args: Arguments) -> None:
    """Undo the latest successful run from its backup."""
    table = _get_target_table(spark, args)
    run = revert(table, args.run_id)
    if args.report:
        refresh_report(open_report_table(spark, args.report), table, run)
    print("reverted")


def _backups(spark: SparkSession, args: Arguments) -> None:
    """List the backup folders that can be deleted without losing the latest runs' backups."""
    for folder in list_expired_backups(
        _get_existing_table(spark, args), args.keep_runs
    ):
        print(folder)


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the table in the catalog as an external table, and list its partitions."""
    name = args.name or catalog.DEFAULT_TABLE_NAME
    _warn_if_in_memory_catalog(spark, name)
    catalog.register(_get_table_by_path(spark, args), name)
    _show_all_rows(catalog.list_partitions(spark, name).select("partition_name"))


def _declare(spark: SparkSession, args: Arguments) -> None:
    """Print the HiveQL that declares a table loaded with --hive-timestamps."""
    table = SessionTable.open(spark, args.table)
    hive.validate_file_schema(table)
    print(hive.build_hive_ddl(table.location, args.name), end="")


def _unregister(spark: SparkSession, args: Arguments) -> None:
    """Drop a table's entry in the catalog and keep its files."""
    catalog.unregister(spark, args.name)


def _check(spark: SparkSession, args: Arguments) -> None:
    """Show each day's rows, the first events and the newest runs; by name, also stale days."""
    table = _get_existing_table(spark, args)
    if table.name:
        days, first_events, _ = inspect_table(spark, table.name)
    else:
        days = count_rows_per_day(table.read())
        first_events = previews.get_first_events(table.read())
    _show_all_rows(days.orderBy(DAY))
    _show_all_rows(first_events)
    table.runs.newest_first().show(args.runs, truncate=False)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Show weekly active users and weekly sessions."""
    table = _get_existing_table(spark, args)
    _show_all_rows(
        weekly_report(spark.table(table.name) if table.name else table.read()).orderBy(
            WEEK
        )
    )


def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Run a report or model on the table's events; sessions are formed from the chosen days."""
    table = _get_existing_table(spark, args)
    days = [
        d for d in table.partitions() if (args.from_day or d) <= d <= (args.to_day or d)
    ]
    _write_or_show(ANALYSES[args.analysis](table.events(days), table.rule), args.save)


def _plan(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made plan on a data folder."""
    _write_or_show(available_plans()[args.plan](spark, args.data), args.save)


def _get_target_table(spark: SparkSession, args: Arguments) -> SessionTable:
    """The table to write to. Under a name, each run updates the partitions of its own days."""
    table = _get_table_by_path(spark, args)
    if not args.name:
        return table
    _warn_if_in_memory_catalog(spark, args.name)
    return catalog.register_if_absent(table, args.name)


def _get_table_by_path(spark: SparkSession, args: Arguments) -> SessionTable:
    table = SessionTable.open(spark, args.table)
    options = {"gap_seconds": args.gap_seconds, "zone": args.zone}
    given = {name: value for name, value in options.items() if value is not None}
    for_hive = table.hive_timestamps or args.hive_timestamps
    return replace(table, rule=replace(table.rule, **given), hive_timestamps=for_hive)


def _get_existing_table(spark: SparkSession, args: Arguments) -> SessionTable:
    if args.name:
        return catalog.open_by_name(spark, args.name)
    table = SessionTable.open(spark, args.table)
    if not table.files.exists(table.path):
        raise FileNotFoundError(f"there is no table at {table.location}")
    return table


def _warn_if_in_memory_catalog(spark: SparkSession, name: str) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning("without --hive, the name %s is gone when this command ends", name)


def _print_run_summary(run: RunRecord | None) -> None:
    print(json.dumps(asdict(run)) if run else "nothing to do")


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)


def _show_all_rows(rows: DataFrame) -> None:
    """Print a whole report. Each has a row per day or week, or a limit of its own."""
    whole = rows.toArrow()
    rows.sparkSession.createDataFrame(whole, rows.schema).show(
        whole.num_rows, truncate=False
    )


def _paths(text: str) -> list[str]:
    if paths := [path.strip() for path in text.split(",") if path.strip()]:
        return paths
    raise argparse.ArgumentTypeError("give at least one path")


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _build_parser() -> argparse.ArgumentParser:
    table, writing, run, inputs, save = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    table.add_argument(
        "--table", "--output", required=True, help="folder of the session table"
    )
    reading = argparse.ArgumentParser(add_help=False)
    either = reading.add_mutually_exclusive_group(required=True)
    either.add_argument("--table", help="folder of the session table")
    either.add_argument("--name", help="its name in the catalog")
    writing.add_argument("--name", help="catalog name to register the table under")
    writing.add_argument(
        "--gap-seconds", type=int, help="of a new table; by default 300"
    )
    writing.add_argument("--zone", help="of a new table; by default Asia/Seoul")
    writing.add_argument(
        "--hive-timestamps", action="store_true", help="store times as Hive does"
    )
    run.add_argument(
        "--run-id", help="letters, digits, '_' and '-'; by default run_<epoch ms>"
    )
    inputs.add_argument(
        "--input", type=_paths, required=True, help="comma-separated paths"
    )
    save.add_argument(
        "--save", help="new folder for the whole result; else some rows are shown"
    )

    parser = argparse.ArgumentParser(prog="sessionflow", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="keep names in the Hive metastore"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add(_audit, inputs)
    load = add(_load, inputs, table, writing, run)
    load.add_argument(
        "--strict", action="store_true", help="refuse a batch with an invalid time"
    )
    load.add_argument(
        "--dry-run", action="store_true", help="only show the effect on each day"
    )
    load.add_argument(
        "--debug", action="store_true", help="show a few rows of every stage"
    )
    append = add(_append, inputs, table, writing, run)
    append.add_argument("--month", type=_month, required=True, help="as yyyy-MM")
    add(_merge, inputs, table, writing, run)
    follow = add(_follow, table, writing)
    follow.add_argument("--feed", required=True, help="folder of Parquet messages")
    follow.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    follow.add_argument(
        "--every-seconds", type=int, default=3600, help="between two merges"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when the feed is caught up"
    )
    add(_repair, table, writing, run).add_argument("--from-day", type=_day)
    compaction = add(_compact, table, writing, run)
    compaction.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    add(_rollback, table, writing).add_argument("--run-id", required=True)
    reverting = add(_revert, table, writing)
    reverting.add_argument("--run-id", required=True)
    reverting.add_argument(
        "--report", help="folder of a stored weekly report to refresh as well"
    )
    add(_backups, reading).add_argument("--keep-runs", type=int, required=True)
    add(_register, table, writing)
    add(_declare, table).add_argument("--name", default=catalog.DEFAULT_TABLE_NAME)
    add(_unregister).add_argument("--name", default=catalog.DEFAULT_TABLE_NAME)
    add(_check, reading).add_argument(
        "--runs", type=int, default=20, help="how many to show"
    )
    add(_report, reading)
    analyze = add(_analyze, reading, save)
    analyze.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="%(choices)s"
    )
    analyze.add_argument("--from-day", type=_day)
    analyze.add_argument("--to-day", type=_day)
    plan = add(_plan, save)
    plan.add_argument(
        "plan", choices=sorted(available_plans()), metavar="plan", help="%(choices)s"
    )
    plan.add_argument("--data", required=True, help="folder of the Parquet data sets")
    return parser
