"""Check executed physical plans for event scan counts and expensive operators."""

import re

import pytest

from sessionflow import runtime
from sessionflow.plans import available_plans
from tests.support import get_final_plan

EXPECTED_EXPORT_SCANS = {
    "weekly_activity": 1,
    "wau_by_time_zone": 1,
    "activity_by_period": 1,
    "rolling_active_users": 1,
    "weekly_retention_cohorts": 1,
    "weekly_growth_accounting": 1,
    "daily_volume_anomalies": 1,
    "session_gap_sensitivity": 1,
    "weekly_session_engagement": 1,
    "peak_concurrent_sessions": 1,
    "category_transitions": 1,
    "product_price_history": 1,
    "approx_hot_keys": 1,
    "first_events_preview": 1,
    "session_trace": 1,
    "session_summary": 1,
    "session_funnel": 1,
    "abandoned_carts": 1,
    "purchase_lead_up": 1,
    "viewed_next_products": 1,
    "sessionize_events": 2,
}


def count_scans(plan):
    """Count scans, including those hidden when a reused exchange originated in an empty branch."""
    exchange_ids = set(re.findall(r"- \w*(?<!Reused)Exchange .*plan_id=(\d+)", plan))
    reused_exchange_ids = set(re.findall(r"- ReusedExchange .*plan_id=(\d+)", plan))
    return plan.count("ColumnarToRow") + len(reused_exchange_ids - exchange_ids)


@pytest.mark.parametrize(("name", "scans"), EXPECTED_EXPORT_SCANS.items())
def test_reports_avoid_extra_scans_python_udfs_and_cross_joins(
    spark, small_data, name, scans
):
    plan = get_final_plan(available_plans()[name](spark, small_data))
    assert count_scans(plan) == scans
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["session_summary", "session_funnel", "abandoned_carts"]
)
def test_session_reports_reuse_event_shuffle_for_slots_and_details(
    spark, small_data, name
):
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(available_plans()[name](spark, small_data))
    assert count_scans(plan) == 1
    assert plan.count("- Exchange") <= 6


def test_weekly_report_prunes_scan_to_two_columns(spark, small_data):
    plan = get_final_plan(available_plans()["weekly_activity"](spark, small_data))
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan) == [
        "event_time:string,user_id:bigint"
    ]
