"""Machine learning and graph analysis plans over the main export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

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
from sessionflow.plans.inputs import SHOP, shop_events
from sessionflow.sources.datasets import read_dataset


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids connected by shared source session tokens, e.g. on shared devices."""
    return identity.linked_user_groups(read_dataset(spark, data_dir, SHOP))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive views."""
    return navigation.navigation_rank(shop_events(spark, data_dir))


def product_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that browsing from each product reaches a purchase before exit."""
    return navigation.purchase_chance(shop_events(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-viewed products without using the category hierarchy."""
    return navigation.product_communities(shop_events(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding, a substitute and a suggested category for each viewed product."""
    return navigation.product_embeddings(shop_events(spark, data_dir))


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture to inter-event gaps and find the best separating threshold."""
    return gap_mixture.learn_session_gap(shop_events(spark, data_dir))


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score purchase propensity at session start for sessions in the last two weeks."""
    return propensity.predict_session_purchase(shop_events(spark, data_dir))


def predict_next_week_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prior week's active users on propensity to return in the last complete week."""
    return propensity.predict_next_week_return(shop_events(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals and one of four segments, numbered from least to most active."""
    return segments.segment_users(shop_events(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, holding out the last seven days from training."""
    events = shop_events(spark, data_dir).dropna(subset=["user_id", "product_id"])
    return recommend.recommend_products(recommend.exclude_last_days(events, 7))


def forecast_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week forecast of daily users per category against actuals."""
    return forecast.backtest_forecast(shop_events(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's anomaly score from its event rate, browsing breadth and actions."""
    return anomalies.session_anomaly_scores(shop_events(spark, data_dir))
