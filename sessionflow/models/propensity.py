"""Logistic regression models for purchase and retention propensity, trained only on past data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import before, so_far, sum_columns
from sessionflow.functions.events import has_type, event_type_indicator
from sessionflow.functions.times import HOUR_SECONDS, local_date, week_start
from sessionflow.graph.linear import NotConverged
from sessionflow.operators.slots import build_session_slots, aggregate_sessions
from sessionflow.operators.timing import filter_identified_events
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize

REGULARIZATION = 1e-3
MAX_ITERATIONS = 500


def predict_session_purchase(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, test_days: int = 14
) -> DataFrame:
    """Predict purchase probability at session start for each session in the last `test_days` days.

    Features come from the user's earlier sessions and from the session's first second. To prevent
    leakage, training uses no test-period events, even to label a session that spans the cutoff.
    """
    first_event_aggs = {
        name: (F.min, F.when(has_type(event_type), F.col("event_second")))
        for name, event_type in (("first_cart", "cart"), ("first_purchase", "purchase"))
    }
    start = F.col("first_second")
    has_cart = F.col("first_cart").isNotNull()
    has_purchase = F.col("first_purchase").isNotNull()
    user_window = Window.partitionBy("user_id").orderBy("session_seq")
    gap_seconds = start - F.lag("last_second").over(user_window)
    prev_cart_abandoned = F.lag(has_cart & ~has_purchase).over(user_window)
    features = _assemble_features(
        F.ln(F.col("session_seq") + 2),
        F.log1p(F.count_if(has_purchase).over(before(user_window))),
        F.log1p(F.count_if(has_cart).over(before(user_window))),
        F.log1p(F.avg("event_count").over(before(user_window))),
        F.col("session_seq") == 1,
        F.log1p(gap_seconds),
        F.lag(has_purchase).over(user_window),
        prev_cart_abandoned,
        prev_cart_abandoned & (gap_seconds < HOUR_SECONDS),
        F.col("first_cart") == start,
        F.col("first_purchase") == start,
        F.weekday(local_date(start, rule.zone)) >= 5,
    )
    sessions = materialize(
        aggregate_sessions(
            filter_identified_events(events), rule, **first_event_aggs
        ).select(
            "user_id",
            "session_start_time_kst",
            local_date(start, rule.zone).alias("start_day"),
            local_date("last_second", rule.zone).alias("end_day"),
            local_date("first_purchase", rule.zone).alias("purchase_day"),
            features,
        ),
        "session-features",
    )
    last_training_day = sessions.agg(F.date_sub(F.max("end_day"), test_days)).first()[0]
    is_training = F.col("start_day") <= F.lit(last_training_day)
    label = F.coalesce(F.col("purchase_day") <= F.lit(last_training_day), F.lit(False))
    return _fit_and_score(
        sessions.filter(is_training), label, sessions.filter(~is_training)
    ).select(
        "user_id",
        "session_start_time_kst",
        F.col("purchase_day").isNotNull().alias("purchased"),
        "score",
    )


def predict_next_week_return(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Predict retention in the last complete week for users who were active the week before.

    Each earlier active user-week is a training example, labelled by activity in the following week.
    """
    day = local_date("first_second", rule.zone)
    user_weeks = (
        build_session_slots(
            filter_identified_events(events),
            rule,
            purchases=(F.sum, event_type_indicator("purchase")),
        )
        .groupBy("user_id", week_start(day).alias("week"))
        .agg(
            F.count_distinct(day).alias("active_days"),
            F.max(F.weekday(day)).alias("last_weekday"),
            F.count_if("opens_session").alias("sessions"),
            *sum_columns("event_count", "purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("week"))
    tenure_weeks = F.datediff("week", F.min("week").over(so_far(user_window))) / 7 + 1
    features = _assemble_features(
        F.ln("active_days"),
        F.log1p("sessions"),
        F.ln("event_count"),
        F.col("purchases") > 0,
        F.col("last_weekday"),
        F.log1p(F.sum("active_days").over(user_window.rangeBetween(-7, -1))),
        F.log1p(F.sum("active_days").over(user_window.rangeBetween(-21, -1))),
        F.ln(F.sum("active_days").over(so_far(user_window)) / tenure_weeks),
        tenure_weeks == 1,
    )
    returned = F.lead("week").over(user_window).eqNullSafe(F.date_add("week", 7))
    examples = materialize(
        user_weeks.select("user_id", "week", returned.alias("returned"), features),
        "week-features",
    )
    test_week = F.lit(examples.agg(F.date_sub(F.max("week"), 14)).first()[0])
    training = examples.filter(F.col("week") < test_week)
    scored = _fit_and_score(
        training, F.col("returned"), examples.filter(F.col("week") == test_week)
    )
    return scored.select("user_id", "returned", "score")


def _assemble_features(*cols: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles, filling nulls with 0."""
    numeric_cols = [F.coalesce(col.cast("double"), F.lit(0.0)) for col in cols]
    return F.array(*numeric_cols).alias("features")


def _fit_and_score(training: DataFrame, label: Column, rows: DataFrame) -> DataFrame:
    """Fit on `training` and add the predicted probability of `label` to `rows` as `score`.

    Falls back to a Laplace-smoothed base rate if the training labels are constant.
    """
    positives, total = training.agg(F.count_if(label), F.count("*")).first()
    if positives in (0, total):
        return rows.withColumn("score", F.lit((positives + 1) / (total + 2)))
    vector = array_to_vector(F.col("features"))
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-5, family="binomial"
    ).fit(
        training.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConverged(f"the fit still improves after {MAX_ITERATIONS} iterations")
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (F.col("features")[i] * w for i, w in enumerate(weights)),
        F.lit(model.intercept),
    )
    return rows.withColumn("score", 1 / (1 + F.exp(-margin)))
