"""Test that plans reading the main export handle input with zero or one valid row."""

import pyarrow.parquet as pq
import pytest

from sessionflow.plans import available_plans
from sessionflow.sources.datasets import DECLARED_SCHEMAS
from tests.support import make_arrow_table, event, collect_sorted_rows

# Plans with data-dependent branching. The others are single queries that Spark runs on any input.
PLANS = [
    name
    for name, plan in available_plans().items()
    if plan.__module__.endswith(("learning", "estimates"))
]
NEIGHBOUR_DEPENDENT_COLUMNS = [
    "substitute_product_id",
    "substitute_similarity",
    "suggested_category_id",
]
WRITING_PLANS = [
    "publish_hive_table",
    "wau_by_user",
    "register_session_table",
    "read_week_from_table",
    "backup_replaced_days",
    "rollback_failed_load",
    "restart_interrupted_load",
    "revert_finished_load",
    "top_session_paths",
    "bought_together",
    "merge_late_events",
    "append_months_with_carryover",
    "refresh_weekly_report",
    "compact_day_partitions",
    "read_event_csv",
    "quarantine_malformed_lines",
    "stream_csv_ingest",
    "stream_sliding_active_users",
    "stream_session_table",
    "stream_wau",
]


def write_data_dir(data_dir, shop_events):
    for name, schema in DECLARED_SCHEMAS.items():
        rows = shop_events if name == "shop_events" else []
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def without_events(start_plans, tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("none"), [event(None, None)])
    return start_plans(test_no_usable_row_gives_no_result, data_dir)


@pytest.fixture(scope="module")
def with_one_event(start_plans, tmp_path_factory):
    single_event = event(1, "2024-01-01 00:00:00", product_id=2, category_id=3)
    data_dir = write_data_dir(tmp_path_factory.mktemp("one"), [single_event])
    return start_plans(test_a_single_event_gives_no_null, data_dir)


@pytest.mark.parametrize("name", PLANS + WRITING_PLANS)
def test_no_usable_row_gives_no_result(without_events, name):
    assert collect_sorted_rows(without_events[name].result()) == []


@pytest.mark.parametrize("name", PLANS)
def test_a_single_event_gives_no_null(with_one_event, name):
    result = with_one_event[name].result()
    null_columns = NEIGHBOUR_DEPENDENT_COLUMNS if name == "product_embeddings" else []
    assert [
        column for column in result.schema.names if result[column].null_count
    ] == null_columns
