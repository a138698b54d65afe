"""Registry of the reports and models that require only timestamped events and a session rule.

The CLI runs them on a published table. Most accept additional options when called directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sessionflow.models import (
    anomalies,
    forecast,
    gap_mixture,
    identity,
    navigation,
    propensity,
    recommend,
    segments,
)
from sessionflow.reports import (
    approximate,
    audience,
    journeys,
    paths,
    products,
    quality,
    sessions,
    weekly,
)
from sessionflow.rule import SessionRule

ANALYSES: dict[str, Callable[[DataFrame, SessionRule], DataFrame]] = {
    "weekly-activity": weekly.weekly_activity,
    "user-weeks": weekly.user_week_activity,
    "periods": audience.activity_by_period,
    "rolling-users": audience.rolling_active_users,
    "retention": audience.retention_cohorts,
    "growth": audience.growth_accounting,
    "hours": audience.hour_of_week_traffic,
    "profiles": audience.user_profiles,
    "sessions": sessions.session_summary,
    "engagement": sessions.weekly_engagement,
    "crawlers": sessions.automated_sessions,
    "gap-sensitivity": sessions.gap_sensitivity,
    "boundaries": sessions.boundary_crossings,
    "concurrency": sessions.peak_concurrency,
    "source-tokens": sessions.source_token_agreement,
    "funnel": journeys.funnel,
    "paths": paths.top_paths,
    "transitions": journeys.category_transitions,
    "landings": journeys.landing_products,
    "abandoned-carts": journeys.abandoned_carts,
    "lead-up": journeys.purchase_lead_up,
    "categories": products.weekly_categories,
    "brands": products.weekly_top_brands,
    "viewed-next": products.viewed_next,
    "bought-together": products.bought_together,
    "prices": products.price_history,
    "duplicates": quality.duplicate_audit,
    "volumes": quality.volume_anomalies,
    "weekly-estimates": approximate.weekly_distincts,
    "week-overlap": approximate.week_overlap,
    "quantiles": approximate.session_quantiles,
    "hot-keys": lambda events, _: approximate.hot_keys(events),
    "linked-users": lambda events, _: identity.linked_user_groups(events),
    "recommendations": lambda events, _: recommend.recommend_products(events),
    "navigation-rank": navigation.navigation_rank,
    "purchase-chance": navigation.purchase_chance,
    "communities": navigation.product_communities,
    "embeddings": navigation.product_embeddings,
    "learned-gap": gap_mixture.learn_session_gap,
    "purchase-scores": propensity.predict_session_purchase,
    "return-scores": propensity.predict_next_week_return,
    "segments": segments.segment_users,
    "forecast": forecast.backtest_forecast,
    "anomalies": anomalies.session_anomaly_scores,
}
