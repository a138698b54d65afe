"""Test that every plan with reference SQL matches it exactly on the provided and edge-case data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from sessionflow.plans import (
    available_plans,
    loads,
    loads_sql,
    sessions_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_same_rows, run_sql


def get_reference_sql(plan):
    module_name = f"{plan.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), plan.__name__.upper(), None
    )


SQL_BY_PLAN = {
    name: sql
    for name, plan in available_plans().items()
    if (sql := get_reference_sql(plan))
}
ASCENDING_PLANS = {
    "csv_to_weekly_report",
    "partition_check",
    "touched_days",
    "wau_by_session",
    "wau_by_user",
    "weekly_activity",
    "weekly_activity_other_log",
}


@pytest.fixture(scope="module", params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(start_plans, data_dir):
    return start_plans(test_plan_matches_its_sql, data_dir)


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_its_sql(results, data_dir, name):
    actual = results[name].result()
    assert_same_rows(actual, run_sql(data_dir, SQL_BY_PLAN[name]))
    if name in ASCENDING_PLANS:
        assert actual[0].to_pylist() == sorted(actual[0].to_pylist())


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_data, name):
    assert run_sql(awkward_data, SQL_BY_PLAN[name]).num_rows > 0


def test_partition_check_writes_preview_of_first_events(spark, awkward_data, tmp_path):
    loads.partition_check(spark, awkward_data, preview=str(tmp_path / "first"))
    expected = run_sql(awkward_data, sessions_sql.FIRST_EVENTS_PREVIEW)
    assert expected.num_rows == 20
    assert_same_rows(spark.read.parquet(str(tmp_path / "first")), expected)


def test_run_log_lists_days_from_latest_success_per_run_id(spark, awkward_data):
    records = loads.load_run_log(spark, awkward_data)
    expected = run_sql(awkward_data, loads_sql.LOGGED_RUN_DAYS)
    assert_same_rows(records.dropna().select(expected.schema.names), expected)


def test_compaction_preserves_totals_and_leaves_one_file_per_day(spark, awkward_data):
    partition_stats = upkeep.compact_day_partitions(spark, awkward_data).toArrow()
    expected = run_sql(awkward_data, upkeep_sql.COMPACTED_DAY_TOTALS)
    assert_same_rows(partition_stats.select(expected.schema.names), expected)
    assert set(partition_stats["files_after"].to_pylist()) == {1}
    assert max(partition_stats["files_before"].to_pylist()) >= 3
