import json
from inspect import signature

import pyarrow.parquet as pq
import pytest

from sessionflow.analyses import ANALYSES
from sessionflow.cli import main
from sessionflow.schema import EVENT_COLUMNS, FEED_SCHEMA
from tests.support import make_arrow_table, event, make_message, get_session_ids


def export(directory, filename, *event_times):
    lines = [
        ",".join(EVENT_COLUMNS),
        *(f"{event_time},view,1,,,,,7," for event_time in event_times),
    ]
    (directory / filename).write_text("\n".join(lines))
    return str(directory / filename)


@pytest.fixture
def run(table, capsys):
    def run_command(command, *args, status=0):
        assert main([command, "--table", table.path, *args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_load_register_check_and_report(spark, run, tmp_path):
    inputs = [
        export(tmp_path, f"{n}.csv", f"2024-01-0{n} 00:00:00 UTC") for n in (1, 2)
    ]
    run_record = json.loads(
        run("load", "--input", ", ".join(inputs), "--name", "cli.sessions")
    )
    assert run_record["days"] == ["2024-01-01", "2024-01-02"]
    assert spark.table("cli.sessions").count() == 2
    assert "event_date_kst=2024-01-02" in run("register")
    assert run_record["run_id"] in run("check")
    assert "|2024-01-01|1|2|" in run("report").replace(" ", "")
    assert run("compact") == run("repair") == "nothing to do\n"
    assert run("rollback", "--run-id", run_record["run_id"]) == "nothing to roll back\n"
    first_day_output = run("analyze", "user-weeks", "--to-day", "2024-01-01")
    assert "|2024-01-01|7|1|1|" in first_day_output.replace(" ", "")

    run("revert", "--run-id", run_record["run_id"], "--name", "cli.sessions")
    assert spark.table("cli.sessions").count() == 0
    assert main(["unregister", "--name", "cli.sessions"]) == 0
    assert not spark.catalog.tableExists("cli.sessions")


def test_check_and_report_resolve_table_by_name_and_show_latest_runs(
    run, capsys, tmp_path
):
    for day, name_args in ((1, ["--name", "cli.named"]), (2, [])):
        path = export(tmp_path, f"{day}.csv", f"2024-01-0{day} 00:00:00 UTC")
        run(
            "load",
            "--input",
            path,
            "--run-id",
            f"day{day}",
            "--hive-timestamps",
            *name_args,
        )
    assert main(["check", "--name", "cli.named", "--runs", "1"]) == 0
    assert main(["report", "--name", "cli.named"]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2024-01-02|unlisted|1|0|" in output and "|2024-01-01|1|1|" in output
    assert "|day2|" in output and "|day1|" not in output
    assert run("backups", "--keep-runs", "1").strip().endswith("run_id=day1")
    assert "STORED AS PARQUET" in run("declare")
    assert main(["report", "--name", "cli.mistyped"]) == 1


def test_later_runs_reuse_session_rule_from_first_run(table, run, tmp_path):
    rule_args = ["--zone", "UTC", "--gap-seconds", "900"]
    late_events_path = tmp_path / "late.parquet"
    pq.write_table(
        make_arrow_table(
            [make_message(1, event(7, "2024-01-31 23:40:00"))], FEED_SCHEMA
        ),
        late_events_path,
    )
    january_path = export(tmp_path, "01.csv", "2024-01-31 23:50:00")
    run("append", "--input", january_path, "--month", "2024-01", *rule_args)
    run("merge", "--input", str(late_events_path))
    assert get_session_ids(table) == ["7_20240131234000_000001"] * 2


def test_follow_resumes_from_checkpoint(table, run, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for message_id, event_time in enumerate(
        ["2024-01-01 00:04:00", "2024-01-01 00:00:00"]
    ):
        messages = make_arrow_table(
            [make_message(message_id, event(7, event_time))], FEED_SCHEMA
        )
        pq.write_table(messages, feed_dir / f"{message_id}.parquet")
        run(
            "follow",
            "--feed",
            str(feed_dir),
            "--checkpoint",
            str(tmp_path / "state"),
            "--once",
        )
    assert get_session_ids(table) == ["7_20240101090000_000001"] * 2


def test_audit_counts_invalid_timestamps(spark, capsys, tmp_path):
    assert main(["audit", "--input", export(tmp_path, "1.csv", "soon", "")]) == 0
    assert "|2|1|1|0|0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_signature_starts_with_events_and_rule(name):
    assert list(signature(ANALYSES[name]).parameters)[:2] in (
        ["events", "rule"],
        ["events", "_"],
    )


def test_dry_run_prints_debug_output_without_publishing(table, run, tmp_path):
    path = export(tmp_path, "1.csv", "2024-01-01 00:00:00 UTC")
    output = run("load", "--input", path, "--dry-run", "--debug")
    assert all(part in output for part in ("user_session: string", "_000001", "create"))
    assert table.partitions() == []


def test_rejected_load_exits_with_error_message(run, tmp_path):
    path = export(tmp_path, "1.csv", "soon")
    assert "no valid time" in run("load", "--input", path, "--strict", status=1)


def test_report_fails_on_missing_table(run):
    assert "no table" in run("report", status=1)


def test_runs_plan_by_name_and_saves_result(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "plan",
                "hour_of_week_traffic",
                "--data",
                small_data,
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 168
