"""Forecast daily active users per category.

Most categories are too small to model individually, so the forecast is top-down: the overall total
is forecast from its recent level and weekly seasonality, then allocated by each category's recent
share. Medians make the level and seasonality robust to outliers such as outages and promotions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.times import local_date
from sessionflow.operators.calendar import explode_following_days
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize


@dataclass(frozen=True)
class LookbackConfig:
    """Lookback windows for level and weekly seasonality, and the half-life of category shares."""

    level_days: int = 14
    rhythm_days: int = 56
    share_half_life_days: float = 14


def daily_category_users(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count distinct `users` per `category_id` and `day_kst`."""
    return (
        events.dropna(subset=["user_id", "category_id"])
        .groupBy("category_id", local_date("event_second", rule.zone).alias("day_kst"))
        .agg(F.count_distinct("user_id").alias("users"))
    )


def forecast_users(
    daily_users: DataFrame,
    cutoff_date: date | None,
    horizon_days: int = 7,
    past: LookbackConfig = LookbackConfig(),
) -> DataFrame:
    """Forecast users per category for the days after `cutoff_date`, using data up to that date."""
    origin = F.lit(cutoff_date).cast("date")
    age = F.col("age")
    history = daily_users.withColumn("age", F.datediff(origin, "day_kst")).filter(
        age >= 0
    )
    weekday = F.weekday("day_kst").alias("weekday")
    totals = (
        history.filter(age < past.rhythm_days)
        .groupBy(age, weekday)
        .agg(*sum_columns("users"))
    )

    weekly_median = F.median("users").over(Window.partitionBy(F.floor(age / 7)))
    seasonality = (
        totals.withColumn("lift", F.col("users") / weekly_median)
        .groupBy("weekday")
        .agg(F.median("lift").alias("lift"))
    )
    recent_totals = totals.filter(age < past.level_days).join(seasonality, "weekday")
    level = recent_totals.agg(F.median(F.col("users") / F.col("lift"))).scalar()

    weighted_users = F.sum(F.col("users") * F.pow(0.5, age / past.share_half_life_days))
    share = F.try_divide("mass", history.agg(weighted_users).scalar())
    forecast = F.coalesce(level * share * F.coalesce("lift", F.lit(1.0)), F.lit(0.0))
    return (
        history.groupBy("category_id")
        .agg(weighted_users.alias("mass"))
        .withColumn("day_kst", explode_following_days(origin, 1, horizon_days))
        .withColumn("weekday", F.weekday("day_kst"))
        .join(seasonality, "weekday", "left")
        .select("category_id", "day_kst", forecast.alias("forecast_users"))
    )


def backtest_forecast(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    horizon_days: int = 7,
    past: LookbackConfig = LookbackConfig(),
) -> DataFrame:
    """Return forecasts and actuals for the `horizon_days` before the latest, incomplete day."""
    daily_users = materialize(daily_category_users(events, rule), "category-days")
    cutoff_date = daily_users.agg(
        F.date_sub(F.max("day_kst"), horizon_days + 1)
    ).first()[0]
    actual = F.coalesce("users", F.lit(0)).alias("actual_users")
    return (
        forecast_users(daily_users, cutoff_date, horizon_days, past)
        .join(daily_users, ["category_id", "day_kst"], "left")
        .select("category_id", "day_kst", actual, "forecast_users")
    )
