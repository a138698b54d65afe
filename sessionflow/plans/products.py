"""Product, brand and category plans over the main export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.plans.inputs import shop_events
from sessionflow.reports import products


def wau_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly users, buyers and revenue at each level of the dot-separated category path."""
    return products.weekly_categories(shop_events(spark, data_dir))


def weekly_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten brands by active users, with revenue and previous rank."""
    return products.weekly_top_brands(shop_events(spark, data_dir))


def viewed_next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products viewed directly after each product, ranked by session count."""
    return products.viewed_next(shop_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with support and lift."""
    return products.bought_together(shop_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price validity intervals from its events, with purchase counts."""
    return products.price_history(shop_events(spark, data_dir))
