"""Approximate metrics computed from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.timing import timed
from sessionflow.plans.inputs import RELOAD, SHOP, shop_events
from sessionflow.reports import approximate
from sessionflow.runtime import new_work_path
from sessionflow.sources.datasets import read_dataset
from sessionflow.sources.partitioned import PartitionedTable


def approx_wau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct users, source sessions and products from the main export."""
    return approximate.weekly_distincts(shop_events(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling active users from stored daily sketches, overwritten by day on reload."""
    path = new_work_path(spark, "user-sketches")
    sketch_table = PartitionedTable(spark, path, approximate.DAILY_SKETCH_SCHEMA)
    for export in (SHOP, RELOAD):
        events = timed(read_dataset(spark, data_dir, export))
        sketch_table.replace_partitions(approximate.build_daily_user_sketches(events))
    return approximate.estimate_rolling_users(sketch_table.read())


def approx_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection of active users for each pair of weeks."""
    return approximate.week_overlap(shop_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of event gaps, session durations and session sizes."""
    return approximate.session_quantiles(shop_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products that appear in at least 0.2% of rows, to detect crawlers and skew."""
    return approximate.hot_keys(read_dataset(spark, data_dir, SHOP))
