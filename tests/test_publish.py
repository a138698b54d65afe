"""Test loads into a table holding the first two of three days, injecting failures at each step."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionflow import (
    SessionRule,
    SessionTable,
    load_events,
    runtime,
    sessionize,
    timed,
)
from sessionflow.schema import DAY, SESSION_COLUMNS
from sessionflow.sources.files import FileSystem
from sessionflow.sources.partitioned import PartitionedTable
from sessionflow.table import catalog, errors, hive
from sessionflow.table.backup import (
    Backup,
    list_expired_backups,
    read_backup,
    revert,
    roll_back,
)
from sessionflow.table.inspection import inspect_table
from sessionflow.table.load import dry_run_load
from sessionflow.table.publish import PublishAttempt, publish
from sessionflow.table.quarantine import read_quarantine
from sessionflow.table.runs import RunLog, resolve_run_id
from tests.support import (
    copy_table,
    list_data_files,
    event,
    make_raw_events_df,
    collect_sorted_rows,
)

D1 = "2024-01-01"
D2 = "2024-01-02"
D3 = "2024-01-03"
ROWS_BEFORE = [(D1, 1), (D2, 1), (D2, 2)]
ROWS_AFTER = [(D1, 1), (D2, 9), (D3, 9)]


def batch(spark, day_user_pairs):
    return make_raw_events_df(
        spark,
        (event(user_id, f"{day} 01:00:00 UTC") for day, user_id in day_user_pairs),
    )


def collect_day_user_pairs(df):
    return collect_sorted_rows(df.select(DAY, "user_id"))


def fail(*_):
    raise OSError("storage is unavailable")


def simulate_interrupted_publish(table, raw_df, replaced_days):
    attempt = PublishAttempt(table, "second")
    attempt.stage(sessionize(timed(raw_df)))
    backup = attempt.back_up()
    attempt.replace_days(backup, replaced_days)
    return attempt, backup


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    loaded_table = SessionTable(
        spark, str(tmp_path_factory.mktemp("first") / "sessions")
    )
    load_events(loaded_table, batch(spark, ROWS_BEFORE), "first")
    return loaded_table


@pytest.fixture
def table(first_load, tmp_path):
    return copy_table(first_load, tmp_path / "o'brien sessions")


@pytest.fixture
def reload(spark):
    return batch(spark, ROWS_AFTER[1:])


def test_load_overwrites_and_backs_up_partitions_and_logs_run(table, reload):
    untouched_files = list_data_files(table)[D1]
    run = load_events(table, reload, "007")
    assert collect_day_user_pairs(table.read()) == ROWS_AFTER
    assert list_data_files(table)[D1] == untouched_files
    assert collect_day_user_pairs(read_backup(table, "007")) == ROWS_BEFORE[1:]
    assert table.runs.find("007") == run
    assert (run.days, run.row_count, run.output_path) == (
        [D2, D3],
        2,
        f"file:{table.path}",
    )
    assert list(Path(table.path, "_staging").iterdir()) == []
    for path in Path(table.path).glob(f"{DAY}=*/*.parquet"):
        assert pq.read_schema(path).names == list(SESSION_COLUMNS[:-1])
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_commit_publishes_staged_files_unchanged_and_backs_up_old_files(table, reload):
    old_files = list_data_files(table)[D2]
    with PublishAttempt(table, "second") as attempt:
        attempt.stage(sessionize(timed(reload)))
        staged_files = list_data_files(attempt.staged)
        attempt.commit()
    assert list_data_files(table).items() >= staged_files.items()
    assert {
        path.name for path in Path(table.path, "_backup").rglob("*.parquet")
    } == old_files


def test_expired_backups_exclude_recent_and_unfinished_runs(table, reload):
    load_events(table, reload, "latest")
    simulate_interrupted_publish(table, reload, [D2])
    assert list_expired_backups(table, keep_runs=1) == [
        f"{table.location}/_backup/run_id=first"
    ]


def test_reusing_run_id_is_idempotent_and_keeps_both_backups(table, reload):
    first_run, rerun = (load_events(table, reload, "second") for _ in range(2))
    assert collect_day_user_pairs(table.read()) == ROWS_AFTER
    assert collect_sorted_rows(table.runs.read().select("run_id")) == [
        ("first",),
        ("second",),
    ]
    assert table.runs.find("second") == rerun
    assert (
        collect_day_user_pairs(
            table.spark.read.schema(table.schema).parquet(first_run.backup_path)
        )
        == ROWS_BEFORE[1:]
    )


def test_invalid_timestamps_are_quarantined_or_fail_strict_load(spark, table, reload):
    dirty_df = reload.unionByName(
        make_raw_events_df(spark, [event(5, "yesterday"), event(6, None)])
    )
    with pytest.raises(errors.InvalidEventTimeError, match="2 rows"):
        load_events(table, dirty_df, "second", strict=True)
    assert collect_day_user_pairs(table.read()) == ROWS_BEFORE
    load_events(table, dirty_df, "second")
    assert collect_day_user_pairs(table.read()) == ROWS_AFTER
    assert collect_sorted_rows(read_quarantine(table, "second").select("user_id")) == [
        (5,),
        (6,),
    ]


def test_rejected_batches_leave_table_unchanged(spark, table, reload):
    files_before = list_data_files(table)
    with pytest.raises(errors.EmptyBatchError):
        load_events(table, batch(spark, []), "second")
    with pytest.raises(errors.InvalidRunIdError):
        load_events(table, reload, "../second")
    with pytest.raises(errors.InvalidEventTimeError):
        publish(table, table.read().withColumn(DAY, F.nullif(DAY, F.lit(D1))), "second")
    assert list_data_files(table) == files_before
    assert table.runs.find("second") is None


@pytest.mark.parametrize(
    ("surviving", "complaint"),
    [(f"{DAY} = '{D1}'", "days missing"), ("user_id = 1", "2 of")],
)
def test_missing_staged_rows_abort_load(table, monkeypatch, surviving, complaint):
    files_before = list_data_files(table)
    sessions_df = table.read()
    original_read = PartitionedTable.read
    monkeypatch.setattr(
        PartitionedTable, "read", lambda self: original_read(self).filter(surviving)
    )
    with pytest.raises(errors.CheckFailed, match=complaint):
        publish(table, sessions_df, "second")
    assert list_data_files(table) == files_before


def test_backup_failure_leaves_partitions_unchanged(table, reload, monkeypatch):
    files_before = list_data_files(table)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "create_text", fail)
        load_events(table, reload, "second")
    assert list_data_files(table) == files_before
    load_events(table, reload, "second")
    assert collect_day_user_pairs(read_backup(table, "second")) == ROWS_BEFORE[1:]


def test_run_log_write_failure_rolls_back_table_and_catalog(
    spark, table, reload, monkeypatch
):
    table, original_rows = catalog.register(
        table, "drills.rollback"
    ), collect_sorted_rows(table.read())
    monkeypatch.setattr(RunLog, "write", fail)
    with pytest.raises(OSError, match="unavailable"):
        load_events(table, reload, "second")
    assert collect_sorted_rows(spark.table(table.name)) == original_rows
    assert table.partitions() == [D1, D2]
    assert collect_sorted_rows(
        catalog.list_partitions(spark, table.name).select(DAY)
    ) == [(D1,), (D2,)]
    assert table.runs.find("second") is None


def test_verify_callback_reads_new_partitions_and_can_reject_them(table, reload):
    observed_rows = []

    def reject_load(loaded_table):
        observed_rows.extend(collect_day_user_pairs(loaded_table.read()))
        raise errors.CheckFailed("too few rows")

    with pytest.raises(errors.CheckFailed):
        load_events(table, reload, "second", verify=reject_load)
    assert (observed_rows, collect_day_user_pairs(table.read())) == (
        ROWS_AFTER,
        ROWS_BEFORE,
    )


def test_staging_cleanup_failure_does_not_roll_back_load(table, reload, monkeypatch):
    monkeypatch.setattr(FileSystem, "remove_tree", fail)
    run = load_events(table, reload, "second")
    assert collect_day_user_pairs(table.read()) == ROWS_AFTER
    assert table.runs.find("second") == run


@pytest.mark.parametrize("replaced_days", [[], [D2], [D3], [D2, D3]])
def test_run_interrupted_at_any_point_can_be_retried(table, reload, replaced_days):
    _, backup = simulate_interrupted_publish(table, reload, replaced_days)
    run = load_events(table, reload, "second")
    assert collect_day_user_pairs(table.read()) == ROWS_AFTER
    assert run.backup_path.endswith(backup.path)
    assert collect_day_user_pairs(read_backup(table, "second")) == ROWS_BEFORE[1:]


def test_retry_with_different_partitions_rolls_back_interrupted_attempt(
    spark, table, reload
):
    simulate_interrupted_publish(table, reload, [D2, D3])
    load_events(table, batch(spark, [(D1, 8)]), "second")
    assert collect_day_user_pairs(table.read()) == [(D1, 8), *ROWS_BEFORE[1:]]


def test_other_runs_are_rejected_until_interrupted_run_is_rolled_back(table, reload):
    simulate_interrupted_publish(table, reload, [D3])
    with pytest.raises(errors.UnfinishedRun, match="second"):
        load_events(table, reload, "third")
    assert roll_back(table, "second")
    assert not roll_back(table, "second")
    assert collect_day_user_pairs(table.read()) == ROWS_BEFORE


def test_run_interrupted_after_run_log_write_is_committed(table, reload):
    attempt, backup = simulate_interrupted_publish(table, reload, [D2, D3])
    attempt.record(backup)
    assert not roll_back(table, "second")
    assert collect_day_user_pairs(table.read()) == ROWS_AFTER
    assert collect_day_user_pairs(read_backup(table, "second")) == ROWS_BEFORE[1:]


def test_committed_runs_revert_in_reverse_order_even_with_same_run_id(
    spark, table, reload
):
    earlier_run = load_events(table, reload, "second")
    load_events(table, batch(spark, [(D3, 4)]), "second")
    with pytest.raises(errors.OutOfOrderError):
        revert(table, "first")
    revert(table, "second")
    assert (collect_day_user_pairs(table.read()), table.runs.latest()) == (
        ROWS_AFTER,
        earlier_run,
    )
    assert collect_day_user_pairs(read_backup(table, "second")) == ROWS_BEFORE[1:]
    revert(table, "second")
    assert (collect_day_user_pairs(table.read()), table.runs.find("second")) == (
        ROWS_BEFORE,
        None,
    )
    revert(table, "first")
    assert (table.partitions(), table.runs.latest()) == ([], None)


def test_rollback_completes_interrupted_revert(table, reload, monkeypatch):
    load_events(table, reload, "second")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Backup, "restore", fail)
        revert(table, "second")
    with pytest.raises(errors.UnfinishedRun):
        revert(table, "second")
    assert roll_back(table, "second")
    assert collect_day_user_pairs(table.read()) == ROWS_BEFORE


def test_table_rejects_different_session_rule_until_empty(table, reload):
    utc_table = replace(table, rule=SessionRule(zone="UTC"))
    with pytest.raises(errors.RuleMismatchError, match="Asia/Seoul"):
        load_events(utc_table, reload)
    assert collect_day_user_pairs(table.read()) == ROWS_BEFORE
    revert(table, "first")
    load_events(utc_table, reload)
    assert SessionTable.open(table.spark, table.path).rule == utc_table.rule


def test_loads_into_externally_written_table_with_ltz_timestamps(
    spark, first_load, reload, tmp_path
):
    existing_table = SessionTable(spark, str(tmp_path / "adopted"))
    sessions_df = first_load.read()
    ntz_columns = [
        name for name, dtype in sessions_df.dtypes if dtype == "timestamp_ntz"
    ]
    with runtime.settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        ltz_df = sessions_df.withColumns(
            {name: F.col(name).cast("timestamp") for name in ntz_columns}
        )
        ltz_df.write.partitionBy(DAY).parquet(existing_table.path)
    Path(existing_table.path, "_backup", "run_id=second", f"{DAY}={D1}").mkdir(
        parents=True
    )
    assert collect_sorted_rows(existing_table.read()) == collect_sorted_rows(
        sessions_df
    )
    load_events(existing_table, reload, "second")
    assert collect_day_user_pairs(existing_table.read()) == ROWS_AFTER
    assert collect_sorted_rows(
        read_backup(existing_table, "second")
    ) == collect_sorted_rows(first_load.read([D2]))


def test_dry_run_reports_changes_without_modifying_table(table, reload):
    files_before = list_data_files(table)
    assert collect_sorted_rows(dry_run_load(table, reload)) == [
        (D2, 1, 2, "shrink"),
        (D3, 1, 0, "create"),
    ]
    assert list_data_files(table) == files_before


def test_quarantine_is_scoped_to_published_attempt(spark, table, reload):
    dirty_df = reload.unionByName(make_raw_events_df(spark, [event(5, "yesterday")]))
    dry_run_load(table, dirty_df, "second")
    assert not Path(table.path, "_quarantine").exists()
    for raw_df, expected_count in ((dirty_df, 1), (reload, 0)):
        load_events(table, raw_df, "second")
        assert read_quarantine(table, "second").count() == expected_count


def test_load_by_name_keeps_catalog_entry_and_syncs_only_loaded_partitions(
    spark, table, reload
):
    table_name = catalog.register(table, "shop.kept").name
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (team = 'growth')")
    spark.sql(f"ALTER TABLE {table_name} DROP PARTITION ({DAY} = '{D1}')")
    load_events(catalog.register_if_absent(table, table_name), reload, "second")
    inspection = inspect_table(spark, table_name)
    assert inspection.days.collect() == [
        (D1, "unlisted", 1, 0),
        (D2, "ok", 1, 1),
        (D3, "ok", 1, 1),
    ]
    assert [row[1:] for row in inspection.weekly_report.collect()] == [(1, 2)]
    catalog.register(table, table_name)
    assert collect_day_user_pairs(spark.table(table_name)) == ROWS_AFTER
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table_name} (team)").first().value == "growth"
    )
    with pytest.raises(errors.LoadRefused, match="register it anew"):
        catalog.register_if_absent(
            replace(table, path=f"{table.path}-other"), table_name
        )


def test_hive_table_preserves_int96_timestamps_across_reloads_and_reverts(
    spark, first_load, reload, tmp_path
):
    path = str(tmp_path / "hive")
    load_events(
        SessionTable(spark, path, hive_timestamps=True), batch(spark, ROWS_BEFORE)
    )
    with pytest.raises(errors.RuleMismatchError, match="another form"):
        load_events(SessionTable(spark, path), reload)
    table = SessionTable.open(spark, path)
    revert(table, load_events(table, reload).run_id)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(first_load.read())
    for file in Path(path).glob(f"{DAY}=*/*.parquet"):
        physical_types = [
            column.physical_type for column in pq.read_metadata(file).schema
        ]
        assert physical_types.count("INT96") == 4
    hive.validate_file_schema(table)
    with pytest.raises(errors.CheckFailed, match="timestamp_ntz"):
        hive.validate_file_schema(first_load)


def test_hive_ddl_parses_and_declares_columns_in_table_order(spark):
    ddl = hive.build_hive_ddl("hdfs:///o'brien/sessions", "shop.sessions")
    parser = spark._jsparkSession.sessionState().sqlParser()
    statement_types = [
        parser.parsePlan(statement).nodeName() for statement in ddl.split(";")[:-1]
    ]
    assert statement_types == ["CreateNamespace", "CreateTable", "RepairTable"]
    assert re.findall(r"`(\w+)` [A-Z]", ddl) == list(SESSION_COLUMNS)
    assert ddl.count("TIMESTAMP") == 4 and "STORED AS PARQUET" in ddl


def test_catalog_entry_reflects_loads_and_can_be_dropped_and_recreated(
    spark, table, reload
):
    table = catalog.register(table, "shop.sessions")
    assert collect_day_user_pairs(spark.table("shop.sessions")) == ROWS_BEFORE
    load_events(table, reload, "second")
    assert collect_day_user_pairs(spark.table("shop.sessions")) == ROWS_AFTER
    assert spark.table("shop.sessions").dtypes == table.read().dtypes

    catalog.unregister(spark, "shop.sessions")
    assert not spark.catalog.tableExists("shop.sessions")
    catalog.sync_partitions(catalog.register(table, "shop.sessions"))
    assert collect_day_user_pairs(spark.table("shop.sessions")) == ROWS_AFTER


def test_register_rejects_managed_tables_and_invalid_names(spark, table):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register(table, "precious")
    with pytest.raises(ValueError, match="not a table or database name"):
        catalog.register(table, "a; DROP TABLE precious")
    assert spark.table("precious").count() == 1


def test_reading_selected_days_prunes_other_partitions(table):
    pruned_df = table.read([D2, D3])
    assert collect_day_user_pairs(pruned_df) == ROWS_BEFORE[1:]
    assert {Path(path).parent.name for path in pruned_df.inputFiles()} == {
        f"{DAY}={D2}"
    }


@pytest.mark.parametrize(
    ("requested", "run_id"),
    [(" a-B_1 ", "a-B_1"), (None, "run_0"), ("", "run_0"), (" ", "run_0")],
)
def test_run_ids_are_trimmed_and_default_to_submission_time(requested, run_id):
    assert resolve_run_id(requested, submitted_millis=0) == run_id
