"""Calendar and date spine helpers for reports that must include periods without events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns


def week_start_of(day: date) -> date:
    return day - timedelta(days=day.weekday())


def days_of_week(monday: date) -> list[date]:
    return [monday + timedelta(days=offset) for offset in range(7)]


def date_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with the `earliest` and `latest` values of a non-null column.

    Comparing whole rows prevents column pruning on this branch of the plan, so Spark can reuse
    the shuffles from the main use of `df` instead of rescanning the events.
    """
    row = F.struct(date_col, *(name for name in df.columns if name != date_col))
    return df.agg(
        F.min(row)[date_col].alias("earliest"), F.max(row)[date_col].alias("latest")
    )


def latest_date(df: DataFrame, date_col: str) -> Column:
    """Return the latest value of `date_col` as a scalar subquery."""
    return date_bounds(df, date_col).select("latest").scalar()


def date_span(df: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Build a date spine from the earliest to the latest `date_col`, keeping the column name."""
    dates = F.sequence("earliest", "latest", F.expr(f"INTERVAL {step_days} DAYS"))
    return date_bounds(df, date_col).select(F.explode(dates).alias(date_col))


def fill_calendar(counts: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Add a row of zeros for each date missing from `counts`."""
    count_cols = [name for name in counts.columns if name != date_col]
    zeros = date_span(counts, date_col, step_days).withColumns(
        dict.fromkeys(count_cols, F.lit(0))
    )
    return counts.unionByName(zeros).groupBy(date_col).agg(*sum_columns(*count_cols))


def explode_following_days(
    day: Column | str, start_offset: int, end_offset: int
) -> Column:
    """Generate one row per date from `start_offset` to `end_offset` days after `day`, inclusive.

    Replicating a day's metrics to every date whose lookback includes it turns a trailing window
    into a plain `groupBy`, which needs no global sort.
    """
    return F.explode(
        F.sequence(F.date_add(day, start_offset), F.date_add(day, end_offset))
    )


def period_start(grain: Column, day: Column) -> Column:
    """Truncate `day` to the given grain: 'day', 'week' or 'month'."""
    return (
        F.when(grain == "day", day)
        .when(grain == "week", F.trunc(day, "week"))
        .when(grain == "month", F.trunc(day, "month"))
    )
