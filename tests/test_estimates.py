"""Compare sketches and samples with exact results on data large enough for sketches to compress."""

import math
from datetime import timedelta
from itertools import combinations

import pytest

from sessionflow.plans import audience, audits, estimates
from sessionflow.plans.audience_sql import ALL_USER_TIMELINES
from sessionflow.plans.audits_sql import LOCALIZE_EVENT_TIMES
from sessionflow.plans.inputs import shop_events
from sessionflow.plans.inputs_sql import RELOADED_TABLE, SHOP, SHOP_SESSIONS, SHOP_TABLE
from sessionflow.reports import approximate
from sessionflow.reports.audience import sample_users
from tests.support import collect_sorted_rows, run_sql, run_sql_to_pandas


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_users_by_period(data_dir, period_column, source):
    sql = f"SELECT {period_column}, list(DISTINCT user_id) FROM {source} GROUP BY 1"
    return {
        start: set(users) - {None}
        for start, users in collect_sorted_rows(run_sql(data_dir, sql))
    }


def test_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT week_start_kst, count(*), count(DISTINCT user_id),
        count(DISTINCT nullif(user_session, '')), count(DISTINCT product_id)
        FROM {SHOP} GROUP BY 1"""
    weekly_estimates = collect_sorted_rows(estimates.approx_wau(spark, data_dir))
    for actual, expected in zip(
        weekly_estimates, collect_sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_rolling_user_counts_reflect_reloaded_partitions(spark, data_dir):
    users_by_day = get_users_by_period(data_dir, "day_kst", RELOADED_TABLE)
    actual = collect_sorted_rows(estimates.approx_rolling_users(spark, data_dir))
    assert len(actual) == (max(users_by_day) - min(users_by_day)).days + 1
    for day, *estimated in actual:
        exact = [
            len(
                set().union(
                    *(
                        users_by_day.get(day - timedelta(offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            for window_days in (7, 28)
        ]
        assert estimated == pytest.approx(exact, rel=0.03)


def test_week_overlaps_are_within_tolerance(spark, data_dir):
    users_by_week = get_users_by_period(data_dir, "week_start_kst", SHOP)
    actual = collect_sorted_rows(estimates.approx_week_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(users_by_week, 2))
    for a, b, *estimated in actual:
        exact = [
            len(users_by_week[a] | users_by_week[b]),
            len(users_by_week[a] & users_by_week[b]),
        ]
        assert estimated == pytest.approx(exact, abs=0.03 * exact[0])


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sessions = run_sql_to_pandas(
        data_dir, f"SELECT duration_seconds, event_count FROM {SHOP_SESSIONS}"
    )
    gaps = run_sql_to_pandas(data_dir, f"SELECT gap_seconds FROM {SHOP_TABLE}").dropna()
    actual = collect_sorted_rows(estimates.approx_session_quantiles(spark, data_dir))
    assert len(actual) == 15
    for metric, percentile, count, value in actual:
        values = {**sessions, **gaps}[metric]
        assert (count, True) == (len(values), value in set(values))
        assert (
            (values < value).mean() - 0.001
            <= percentile / 100
            <= (values <= value).mean() + 0.001
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    events = run_sql(data_dir, "SELECT user_id, product_id FROM shop_events")
    actual = collect_sorted_rows(estimates.approx_hot_keys(spark, data_dir))
    for column in events.schema.names:
        frequencies = (
            events[column].drop_null().to_pandas().value_counts() / events.num_rows
        )
        estimated = {
            value: row_count / events.num_rows
            for name, value, row_count in actual
            if name == column
        }
        required, allowed = (
            set(frequencies[frequencies >= threshold].index)
            for threshold in (0.002, 0.001)
        )
        assert required <= set(estimated) <= allowed
        assert estimated == pytest.approx(
            frequencies[list(estimated)].to_dict(), abs=0.0005
        )


def test_two_stage_sketch_merge_preserves_results(spark, awkward_data, monkeypatch):
    reports = (
        approximate.weekly_distincts,
        approximate.week_overlap,
        approximate.hot_keys,
    )
    events = shop_events(spark, awkward_data)
    expected = [collect_sorted_rows(report(events)) for report in reports]
    monkeypatch.setattr(approximate, "SKETCHES_PER_MERGE", 2)
    assert [
        collect_sorted_rows(report(events.repartition(7))) for report in reports
    ] == expected


def test_sample_contains_complete_timelines_for_about_ten_percent_of_users(
    spark, large_data
):
    all_timelines = set(collect_sorted_rows(run_sql(large_data, ALL_USER_TIMELINES)))
    sampled_timelines = set(
        collect_sorted_rows(audience.sample_user_timelines(spark, large_data))
    )
    assert sampled_timelines <= all_timelines
    assert len(sampled_timelines) == pytest.approx(
        len(all_timelines) / 10, abs=math.sqrt(len(all_timelines))
    )


def test_sampling_depends_only_on_user_id_and_seed(spark, medium_data):
    def collect_user_ids(df):
        return set(collect_sorted_rows(df.select("user_id")))

    events = shop_events(spark, medium_data)
    cart_events = events.where("event_type = 'cart'").repartition(3)
    sampled_users = collect_user_ids(sample_users(events))
    assert collect_user_ids(
        sample_users(cart_events)
    ) == sampled_users & collect_user_ids(cart_events)
    assert collect_user_ids(sample_users(events, seed=1)) != sampled_users
    assert collect_user_ids(sample_users(events, fraction=0.3)) > sampled_users


def test_stage_previews_contain_source_rows_with_stage_columns(spark, awkward_data):
    localized = collect_sorted_rows(run_sql(awkward_data, LOCALIZE_EVENT_TIMES))
    actual = collect_sorted_rows(audits.stage_previews(spark, awkward_data))
    for stage, row_count, derived_count in (
        ("raw", 5, 0),
        ("time", 5, 1),
        ("day", 10, 2),
    ):
        allowed = {
            (*row[:2], *row[3 : 3 + derived_count], *[None] * (2 - derived_count))
            for row in localized
        }
        rows = [row for row in actual if row[0] == stage]
        assert [row[1] for row in rows] == list(range(1, row_count + 1))
        assert {row[2:] for row in rows} <= allowed
