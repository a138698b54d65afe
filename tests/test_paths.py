"""Test that counting paths by fingerprint and ranking them by prefix gives the exact ranking."""

import pytest

from sessionflow.plans.inputs import shop_events
from sessionflow.plans.journeys_sql import TOP_SESSION_PATHS
from sessionflow.reports import paths
from sessionflow.reports.paths import top_paths
from tests.support import (
    assert_same_rows,
    at,
    event,
    collect_sorted_rows,
    run_sql,
    make_timestamped_events_df,
)


def make_visit_events(user, gap_seconds, *event_types):
    return [
        event(user, at("2024-01-01 00:00:00", n * gap_seconds), event_type)
        for n, event_type in enumerate(event_types)
    ]


@pytest.mark.parametrize(("count", "opening_chars"), [(50, 1), (20, 9), (2, 0)])
def test_ranking_is_exact_for_any_prefix_length(
    spark, awkward_data, count, opening_chars
):
    actual = top_paths(
        shop_events(spark, awkward_data), count=count, opening_chars=opening_chars
    )
    expected_sql = f"SELECT * FROM ({TOP_SESSION_PATHS}) WHERE path_rank <= {count}"
    assert_same_rows(actual, run_sql(awkward_data, expected_sql))


def test_paths_match_regardless_of_slot_boundaries_and_embedded_separators(spark):
    long_path = ("view", "cart", "view")
    rows = make_visit_events(1, 1, *long_path) + make_visit_events(
        2, 200, "view", *long_path
    )
    rows += make_visit_events(3, 200, "view>cart", "view") + make_visit_events(
        7, 1, "view", "view>cart"
    )
    rows += [row for user in (4, 5, 6) for row in make_visit_events(user, 1, "zoom")]
    actual = top_paths(
        make_timestamped_events_df(spark, rows), count=1, opening_chars=2
    )
    assert collect_sorted_rows(actual) == [(1, "view>cart>view", 3, 3 / 7)]


@pytest.mark.parametrize(("count", "spelled"), [(2, [1, 3]), (3, [0, 1, 3])])
def test_crawler_path_is_materialized_only_when_in_top_n(
    spark, monkeypatch, count, spelled
):
    materialized_users = []
    original_spell_out = paths._spell_out
    crawler_path = ("view", "cart") * 5_000

    def record_materialized_users(selected_paths, path_segments):
        materialized_users.extend(
            row.session.user_id for row in selected_paths.collect()
        )
        return original_spell_out(selected_paths, path_segments)

    monkeypatch.setattr(paths, "_spell_out", record_materialized_users)
    rows = (
        make_visit_events(0, 1, *crawler_path)
        + make_visit_events(1, 1, "view")
        + make_visit_events(2, 1, "view")
        + make_visit_events(3, 1, "cart")
    )
    actual = collect_sorted_rows(
        top_paths(make_timestamped_events_df(spark, rows), count=count)
    )
    assert [row[1] for row in actual] == ["view", "cart", ">".join(crawler_path)][
        :count
    ]
    assert sorted(materialized_users) == spelled
