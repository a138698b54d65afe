"""Funnel and user journey plans over the main export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.plans.inputs import shop_events
from sessionflow.reports import journeys, paths


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step (view, cart, purchase) by week and top-level category."""
    return journeys.funnel(shop_events(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common action sequences within a session."""
    return paths.top_paths(shop_events(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between top-level categories, including session entries and exits."""
    return journeys.category_transitions(shop_events(spark, data_dir))


def landing_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sessions, bounces and revenue to each session's landing product."""
    return journeys.landing_products(shop_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products left in the cart at session end, with any recovery within a week."""
    return journeys.abandoned_carts(shop_events(spark, data_dir))


def purchase_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the buyer's product views and viewing sessions in the week before each purchase."""
    return journeys.purchase_lead_up(shop_events(spark, data_dir))
