"""Score sessions by how rare their feature values are, based on ECOD (Li et al., 2022).

A feature's score is its negative log right-tail probability, where that probability is the fraction
of sessions with an equal or higher value. There are no thresholds to tune, and because every
session counts once, a crawler cannot skew the baseline through event volume alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import so_far
from sessionflow.functions.events import has_type
from sessionflow.reports.sessions import session_summary
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize

# Features are binned on a log scale in steps of about 5%, so each has fewer than 900 bins.
LEVELS_PER_LOG_UNIT = 20


def _session_features() -> dict[str, Column]:
    event_count = F.col("event_count")
    view_count = F.col("view_count")
    return {
        "pace": event_count / (1 + F.col("duration_seconds") / 60),
        "length": F.col("duration_seconds"),
        "breadth": F.col("product_count"),
        "repetition": event_count / (1 + F.col("product_count")),
        "views_without_action": view_count / (1 + event_count - view_count),
        "actions_without_views": (event_count - view_count) / (1 + view_count),
    }


def session_anomaly_scores(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return each session's `anomaly_score` (sum of feature scores) and top-scoring feature."""
    summary = session_summary(events, rule, view_count=has_type("view"))
    session_cols = (
        "generated_session_id",
        "user_id",
        "session_start_time_kst",
        "event_count",
    )
    features = _session_features()
    bins = [
        F.floor(F.log1p(v) * LEVELS_PER_LOG_UNIT).alias(name)
        for name, v in features.items()
    ]
    sessions = materialize(summary.select(*session_cols, *bins), "session-traits")

    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(so_far(feature_window.orderBy(F.desc("level"))))
    score_lookup = (
        sessions.unpivot([], list(features), "trait", "level")
        .groupBy("trait", "level")
        .count()
        .withColumn("surprise", F.ln(F.sum("count").over(feature_window) / tail_count))
        .groupBy("trait")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("level", "surprise"))).alias(
                "by_level"
            )
        )
        .agg(F.map_from_entries(F.collect_list(F.struct("trait", "by_level"))))
    )
    scores = [
        F.col("surprise_table")[name][F.col(name)].alias("surprise")
        for name in features
    ]
    scored_features = [
        F.struct(score, F.lit(name).alias("trait"))
        for name, score in zip(features, scores, strict=True)
    ]
    return sessions.withColumn("surprise_table", score_lookup.scalar()).select(
        *session_cols,
        sum(scores).alias("anomaly_score"),
        F.greatest(*scored_features).trait.alias("main_trait"),
    )
