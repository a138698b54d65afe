"""Test models against direct solutions, simple baselines and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessionflow.graph.linear import NotConverged
from sessionflow.models import (
    anomalies,
    forecast,
    gap_mixture,
    propensity,
    recommend,
    segments,
)
from sessionflow.plans import learning
from sessionflow.plans.audience_sql import ALL_USER_TIMELINES
from sessionflow.plans.inputs import shop_events
from sessionflow.plans.inputs_sql import KNOWN_USERS_TABLE, SHOP, session_summary_sql
from sessionflow.plans.products_sql import VIEW_TRANSITIONS
from tests.support import (
    assert_same_rows,
    at,
    event,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
    make_timestamped_events_df,
)
from tests.test_graph import reference_connected_components


@pytest.fixture(params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_known_user_events(data_dir):
    return run_sql_to_pandas(
        data_dir, f"SELECT * FROM {KNOWN_USERS_TABLE} ORDER BY user_id, place"
    )


def load_view_transitions(data_dir):
    return run_sql_to_pandas(
        data_dir,
        f"SELECT product_id AS a, next_product_id AS b FROM {VIEW_TRANSITIONS}",
    )


def to_indexed_pandas(df, *index_cols):
    pdf = df.toArrow().to_pandas(date_as_object=False)
    return pdf.set_index(list(index_cols), verify_integrity=True).sort_index()


def roc_auc(labels, scores):
    positives, ranks = labels.sum(), scores.rank()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_navigation_rank_matches_random_walk_stationary_distribution(spark, data_dir):
    transitions = load_view_transitions(data_dir)
    products = np.union1d(transitions.a, transitions.b)
    counts = pd.crosstab(transitions.a, transitions.b).reindex(
        index=products, columns=products, fill_value=0
    )
    transition_probs = (
        counts.div(counts.sum(axis=1), axis=0).fillna(1 / len(products)).to_numpy()
    )
    teleport_probs = np.full(len(products), 0.15 / len(products))
    expected = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_probs.T, teleport_probs
    )
    actual = to_indexed_pandas(
        learning.product_navigation_rank(spark, data_dir), "product_id"
    )
    assert actual.index.tolist() == products.tolist()
    assert actual.score.to_numpy() == pytest.approx(expected, rel=1e-8)


def test_purchase_probability_matches_absorbing_markov_chain_solution(spark, data_dir):
    transitions = []
    for _, session in load_known_user_events(data_dir).groupby("generated_session_id"):
        first_purchase_time = session.event_time_utc[
            session.event_type == "purchase"
        ].min()
        views = session[
            (session.event_type == "view")
            & ~(session.event_time_utc > first_purchase_time)
        ]
        path = [str(int(product)) for product in views.product_id.dropna()]
        transitions += zip(
            path,
            [*path[1:], "left" if pd.isna(first_purchase_time) else "bought"],
            strict=False,
        )
    counts = pd.crosstab(*map(np.array, zip(*transitions, strict=True)))
    transition_probs = counts.div(counts.sum(axis=1), axis=0)
    transient_probs = transition_probs.reindex(
        columns=counts.index, fill_value=0
    ).to_numpy()
    expected = np.linalg.solve(
        np.eye(len(counts)) - transient_probs, transition_probs["bought"]
    )

    actual = to_indexed_pandas(
        learning.product_purchase_chance(spark, data_dir), "product_id"
    )
    assert len(actual) == len(counts)
    actual = actual.loc[counts.index.astype(int)]
    assert actual.move_count.tolist() == counts.sum(axis=1).tolist()
    assert actual.purchase_chance.to_numpy() == pytest.approx(expected, abs=1e-8)


def test_communities_are_connected_with_modularity_comparable_to_categories(
    spark, medium_data
):
    transitions = load_view_transitions(medium_data)

    def compute_modularity(assignments):
        a = transitions.a.map(assignments)
        b = transitions.b.map(assignments)
        return (a == b).mean() - (
            pd.concat([a, b]).value_counts(normalize=True) ** 2
        ).sum()

    communities = dict(
        collect_sorted_rows(learning.product_communities(spark, medium_data))
    )
    internal_edges = {
        (a, b)
        for a, b in transitions.itertuples(index=False)
        if communities[a] == communities[b]
    }
    assert communities == {
        p: p for p in np.union1d(transitions.a, transitions.b)
    } | reference_connected_components(internal_edges)
    assert compute_modularity(communities) >= 0.95 * compute_modularity(
        load_categories(medium_data)
    )


def load_categories(data_dir):
    sql = "SELECT product_id, coalesce(min(category_id), 0) FROM shop_events GROUP BY 1"
    return dict(collect_sorted_rows(run_sql(data_dir, sql)))


def test_embeddings_recover_categories_without_labels(spark, medium_data):
    category_by_product = load_categories(medium_data)
    products = learning.product_embeddings(spark, medium_data).collect()
    viewed_products_sql = f"""SELECT DISTINCT product_id FROM {SHOP}
        WHERE event_type = 'view' AND product_id IS NOT NULL"""
    assert sorted((p.product_id,) for p in products) == collect_sorted_rows(
        run_sql(medium_data, viewed_products_sql)
    )
    assert np.linalg.norm([p.embedding for p in products], axis=1) == pytest.approx(
        1, abs=1e-5
    )
    products = [p for p in products if p.substitute_product_id is not None]
    true_categories = np.array([category_by_product[p.product_id] for p in products])
    assert len(products) == len(np.unique(load_view_transitions(medium_data)))
    assert (
        np.mean(true_categories == [p.suggested_category_id or 0 for p in products])
        > 0.75
    )
    assert (
        np.mean(
            true_categories
            == [category_by_product[p.substitute_product_id] for p in products]
        )
        > 0.65
    )


def test_gap_mixture_is_em_fixed_point_and_beats_threshold_baseline(spark, data_dir):
    gaps = load_known_user_events(data_dir).gap_seconds
    log_gaps = np.log(gaps[gaps > 0].to_numpy())

    def compute_densities(params, points):
        weight, mean, std = params.T[:, :, None]
        return weight / std * np.exp(-(((points - mean) / std) ** 2) / 2)

    def refit(responsibilities):
        means = responsibilities @ log_gaps / responsibilities.sum(axis=1)
        variances = (responsibilities * (log_gaps - means[:, None]) ** 2).sum(
            axis=1
        ) / responsibilities.sum(axis=1)
        return np.column_stack(
            [responsibilities.mean(axis=1), means, np.sqrt(variances)]
        )

    actual = to_indexed_pandas(
        learning.learn_session_gap(spark, data_dir), "mean_log"
    ).reset_index()
    fitted_params = actual[["weight", "mean_log", "sd_log"]].to_numpy()
    likelihood = compute_densities(fitted_params, log_gaps).sum(axis=0)
    baseline_params = refit(
        np.array([log_gaps < np.log(299.5), log_gaps > np.log(299.5)], dtype=float)
    )
    within_density, between_density = compute_densities(
        fitted_params, np.log(actual.suggested_gap_seconds[0])
    )
    assert actual.component.tolist() == ["within", "between"]
    assert set(actual.gap_count) == {len(log_gaps)}
    assert refit(
        compute_densities(fitted_params, log_gaps) / likelihood
    ) == pytest.approx(fitted_params, abs=1e-3)
    assert (
        np.log(likelihood).mean()
        >= np.log(compute_densities(baseline_params, log_gaps).sum(axis=0)).mean()
    )
    assert within_density == pytest.approx(between_density, rel=1e-4)


def test_gap_mixture_is_empty_with_one_distinct_long_gap(spark):
    rows = [
        event(1, at("2024-01-01 00:00:00", offset)) for offset in (0, 5, 15, 1015, 2015)
    ]
    assert (
        gap_mixture.learn_session_gap(make_timestamped_events_df(spark, rows)).collect()
        == []
    )


def test_session_scores_beat_prior_purchase_count_baseline(spark, medium_data):
    expected = run_sql_to_pandas(
        medium_data,
        f"""SELECT user_id, session_start_time_kst, purchase_count > 0 AS purchased,
            sum(purchased::INTEGER) OVER (
                PARTITION BY user_id ORDER BY session_start_time_kst)::BIGINT
                - purchased::INTEGER AS earlier
        FROM {session_summary_sql(KNOWN_USERS_TABLE)}
        QUALIFY session_start_time_kst::DATE > max(session_end_time_kst::DATE) OVER () - 14
        ORDER BY 1, 2""",
    )
    scored_df = learning.predict_session_purchase(spark, medium_data)
    actual = to_indexed_pandas(
        scored_df, "user_id", "session_start_time_kst"
    ).reset_index()
    pd.testing.assert_frame_equal(
        actual.drop(columns="score"), expected.drop(columns="earlier")
    )
    assert actual.score.between(0, 1).all()
    assert roc_auc(actual.purchased, actual.score) > roc_auc(
        actual.purchased, expected.earlier
    )


def test_session_score_ignores_events_after_first_second(spark, small_data):
    events = shop_events(spark, small_data)
    key_cols = ("session_start_time_kst", "user_id")
    scores = to_indexed_pandas(propensity.predict_session_purchase(events), *key_cols)
    first_start = scores.index[0][0]
    is_later = F.col("event_second") > (first_start - timedelta(hours=9)).timestamp()
    modified_event_type = F.when(is_later, "purchase").otherwise(events.event_type)
    modified_events = events.withColumn("event_type", modified_event_type)
    modified_scores = to_indexed_pandas(
        propensity.predict_session_purchase(modified_events), *key_cols
    )
    assert modified_scores.score.iloc[0] == pytest.approx(
        scores.score.iloc[0], rel=1e-6
    )
    assert modified_scores.purchased.sum() > scores.purchased.sum()


def test_return_scores_beat_active_days_baseline_without_target_leakage(
    spark, large_data
):
    events = load_known_user_events(large_data)
    target_week = events.week_start_kst.max() - timedelta(days=7)
    prior_week_events = events[events.week_start_kst == target_week - timedelta(days=7)]
    active_days = prior_week_events.groupby("user_id").day_kst.nunique()
    returned = active_days.index.isin(
        events.user_id[events.week_start_kst == target_week]
    )

    actual = to_indexed_pandas(
        learning.predict_next_week_return(spark, large_data), "user_id"
    )
    assert actual.index.tolist() == active_days.index.tolist()
    assert actual.returned.tolist() == returned.tolist()
    assert roc_auc(actual.returned, actual.score) > roc_auc(
        actual.returned, active_days
    )

    target_start = (pd.Timestamp(target_week) - timedelta(hours=9)).timestamp()
    in_target_week = F.col("event_second").between(target_start, target_start + 604_799)
    scores_without_target_week = propensity.predict_next_week_return(
        shop_events(spark, large_data).where(~in_target_week)
    )
    assert to_indexed_pandas(
        scores_without_target_week, "user_id"
    ).score.tolist() == pytest.approx(actual.score.tolist())


def test_segment_inertia_does_not_exceed_activity_quartile_baseline(spark, medium_data):
    result = learning.segment_users(spark, medium_data)
    totals = run_sql(medium_data, ALL_USER_TIMELINES)
    assert_same_rows(result.select(totals.schema.names), totals)
    users = to_indexed_pandas(result, "user_id")
    features = np.log1p(users[list(segments.MEASURES)])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(assignments):
        return (
            ((features - features.groupby(assignments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    quartiles = (users.event_count.rank(method="first") - 1) * 4 // len(users)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (nearest_centroid == users.segment).mean() >= 0.98
    assert compute_inertia(users.segment) <= compute_inertia(quartiles)


@pytest.mark.parametrize(
    ("module", "fit"),
    [
        (segments, segments.segment_users),
        (propensity, propensity.predict_next_week_return),
    ],
)
def test_fit_raises_when_not_converged_within_max_iterations(
    spark, small_data, monkeypatch, module, fit
):
    monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    with pytest.raises(NotConverged):
        fit(shop_events(spark, small_data))


def test_identical_users_share_a_segment(spark):
    events = make_timestamped_events_df(
        spark, (event(user, "2024-01-01 00:00:00") for user in range(3))
    )
    assert {row.segment for row in segments.segment_users(events).collect()} == {0}


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium_data):
    events = load_known_user_events(medium_data).dropna(subset="product_id")
    is_holdout = events.day_kst > events.day_kst.max() - timedelta(days=7)
    splits = events.groupby(is_holdout)
    train_products, holdout_products = (
        split.groupby("user_id").product_id.agg(set) for _, split in splits
    )
    user_counts = events[~is_holdout].groupby("product_id").user_id.nunique()
    popular_products = user_counts.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()

    result = to_indexed_pandas(
        learning.recommend_products(spark, medium_data), "user_id", "rec_rank"
    )
    recommended = result.groupby("user_id").product_id.agg(set)
    baseline = train_products.map(
        lambda seen: set([p for p in popular_products if p not in seen][:10])
    )
    assert recommended.index.tolist() == train_products.index.tolist()
    assert all(
        len(recommended[user] - seen) == 10 for user, seen in train_products.items()
    )

    def count_hits(recommendations):
        return sum(
            bool(recommendations.get(user, set()) & products)
            for user, products in holdout_products.items()
        )

    assert count_hits(recommended) > 1.5 * count_hits(baseline)


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    brute_force_sql = f"""
    WITH met AS (
        SELECT user_id, product_id, min(category_id) AS category_id,
            max(CASE event_type WHEN 'purchase' THEN {recommend.PURCHASE_INTEREST}
                WHEN 'cart' THEN {recommend.CART_INTEREST} ELSE 1 END) AS interest
        FROM {KNOWN_USERS_TABLE} WHERE product_id IS NOT NULL GROUP BY 1, 2),
    products AS (
        SELECT product_id, min(category_id) AS category,
            count(*) / sum(count(*)) OVER () AS in_shop,
            count(*) / sum(count(*)) OVER (PARTITION BY category) AS in_category
        FROM met GROUP BY 1),
    scored AS (
        SELECT user_id, product_id, interest,
            (coalesce(sum(interest) OVER (PARTITION BY user_id, category), 0) * in_category
                + {recommend.PRIOR_INTEREST} * in_shop)
            / (sum(interest) OVER (PARTITION BY user_id) + {recommend.PRIOR_INTEREST}) AS score
        FROM (SELECT * FROM products, (SELECT DISTINCT user_id FROM met))
        LEFT JOIN met USING (user_id, product_id))
    SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, product_id)::INTEGER AS rec_rank,
        product_id, score
    FROM scored WHERE interest IS NULL QUALIFY rec_rank <= 10"""
    actual = recommend.recommend_products(shop_events(spark, data_dir))
    assert_same_rows(actual, run_sql(data_dir, brute_force_sql))


def test_forecast_beats_seasonal_naive_baseline(spark, large_data):
    daily_users = run_sql_to_pandas(
        large_data,
        f"""SELECT category_id, day_kst::TIMESTAMP AS day_kst, count(DISTINCT user_id) AS users
        FROM {KNOWN_USERS_TABLE} WHERE category_id IS NOT NULL GROUP BY 1, 2""",
    )
    backtest = to_indexed_pandas(
        learning.forecast_daily_users(spark, large_data), "category_id", "day_kst"
    )

    def get_lagged_counts(lag_days):
        shifted = daily_users.assign(
            day_kst=daily_users.day_kst + timedelta(days=lag_days)
        )
        return shifted.set_index(backtest.index.names).users.reindex(
            backtest.index, fill_value=0
        )

    assert len(backtest) == 7 * daily_users.category_id.nunique()
    assert backtest.index.levels[1].max() == daily_users.day_kst.max() - timedelta(
        days=1
    )
    assert backtest.actual_users.tolist() == get_lagged_counts(0).tolist()
    assert (backtest.forecast_users - get_lagged_counts(0)).abs().sum() < (
        get_lagged_counts(7) - get_lagged_counts(0)
    ).abs().sum()


def test_forecast_learns_weekly_seasonality_without_target_leakage(spark):
    rows = [
        event(user, at("2024-01-01 03:00:00", day * 86_400), category_id=1)
        for day in range(29)
        for user in range(50 if day >= 21 else 6 if day % 7 == 5 else 2)
    ]
    backtest = to_indexed_pandas(
        forecast.backtest_forecast(make_timestamped_events_df(spark, rows)), "day_kst"
    )
    assert backtest.forecast_users.tolist() == pytest.approx([2, 2, 2, 2, 2, 6, 2])


def test_bots_below_fixed_thresholds_get_highest_anomaly_scores(spark, medium_data):
    start = "2024-12-01 00:00:00"
    slow_scraper_events = [
        event(-1, at(start, 100 * n), product_id=n) for n in range(300)
    ]
    cart_bot_events = [event(-2, at(start, n), "cart", product_id=1) for n in range(45)]
    bot_events = make_timestamped_events_df(
        spark, slow_scraper_events + cart_bot_events
    )
    scores = anomalies.session_anomaly_scores(
        shop_events(spark, medium_data).unionByName(bot_events)
    )
    sessions = to_indexed_pandas(scores, "generated_session_id")
    percentile_ranks = sessions.anomaly_score.rank(pct=True)
    assert sessions.anomaly_score.ge(0).all()
    assert percentile_ranks[sessions.user_id < 0].gt(0.99).tolist() == [True, True]
