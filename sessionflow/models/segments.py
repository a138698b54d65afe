"""Segment users by session, event and purchase counts."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.graph.linear import NotConverged
from sessionflow.reports.audience import user_totals
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize

MEASURES = ("session_count", "event_count", "purchase_count")
MAX_ITERATIONS = 500


def segment_users(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    segments: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster identified users with k-means on the standardized logarithms of their totals.

    Segments are numbered from 0 in order of increasing activity, so they are comparable across runs.
    """
    users = materialize(
        user_totals(events, rule).select("user_id", *MEASURES), "user-totals"
    )
    stddevs = users.agg(*(F.stddev_pop(F.log1p(name)) for name in MEASURES)).first()
    # Skip mean-centring and drop zero-variance features, since neither affects distances.
    features = [
        F.log1p(name) / sd for name, sd in zip(MEASURES, stddevs, strict=True) if sd
    ]
    if not features:
        return users.withColumn("segment", F.lit(0))

    user_features = users.withColumn("features", array_to_vector(F.array(features)))
    model = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3).fit(
        user_features
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        raise NotConverged(f"the centres still move after {MAX_ITERATIONS} iterations")
    segment_ids = np.sum(model.clusterCenters(), axis=1).argsort().argsort().tolist()
    segment = F.get(F.lit(segment_ids), "prediction").alias("segment")
    return model.transform(user_features).select("user_id", *MEASURES, segment)
