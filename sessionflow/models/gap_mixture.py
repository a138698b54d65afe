"""Estimate the inactivity threshold that separates within-session from between-session gaps.

Log gaps are modelled as a mixture of two normal distributions (Halfaker et al., 2015) and fitted by
expectation-maximization (EM).
"""

from __future__ import annotations

import math
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.graph.linear import NotConverged
from sessionflow.operators.gaps import gap_counts, slots_with_seconds
from sessionflow.operators.timing import filter_identified_events
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import Scratch
from sessionflow.sources.datasets import create_literal_df

RESULT_COLUMNS = (
    "component string, weight double, mean_log double, sd_log double, "
    "gap_count bigint, suggested_gap_seconds double"
)
# Even a gap of ten thousand years has a logarithm under 27, so there are at most 5,400 bins.
BINS_PER_LOG_UNIT = 200
# Prevents a component from collapsing onto a single gap value repeated by automated traffic.
MIN_SD_LOG = 1e-3
MAX_BINNED_STEPS = 20_000
MAX_EXACT_STEPS = 200

Values = TypeVar("Values", float, np.ndarray, Column)


class Component(NamedTuple):
    weight: float
    mean_log: float
    sd_log: float

    def log_density(self, log_gap: Values) -> Values:
        """Return the log of the weighted density, up to a constant shared by all components."""
        z_score = (log_gap - self.mean_log) / self.sd_log
        return math.log(self.weight / self.sd_log) - z_score**2 / 2


class Mixture(NamedTuple):
    within: Component
    between: Component

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> Mixture:
        """Estimate the mixture from each component's count, sum and sum of squares (M-step)."""
        count, total, sum_squares = moments.T
        means = total / count
        stddevs = np.sqrt(np.maximum(sum_squares / count - means**2, MIN_SD_LOG**2))
        parameters = np.column_stack([count / count.sum(), means, stddevs])
        return cls(*(Component(*row) for row in parameters[np.argsort(means)].tolist()))

    def log_odds(self, log_gap: Values) -> Values:
        """Return the log odds that a gap is within a session rather than between sessions."""
        return self.within.log_density(log_gap) - self.between.log_density(log_gap)

    def distance(self, other: Mixture) -> float:
        return float(np.abs(np.subtract(self, other)).max())

    def crossing_seconds(self) -> float | None:
        """Return the decision boundary in seconds, or None if there is none between the means."""
        grid = np.linspace(self.between.mean_log, self.within.mean_log, 10_001)
        log_odds = self.log_odds(grid)
        return (
            math.exp(np.interp(0, log_odds, grid))
            if log_odds[0] <= 0 <= log_odds[-1]
            else None
        )


def learn_session_gap(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, tolerance: float = 1e-4
) -> DataFrame:
    """Return the fitted 'within' and 'between' components and their decision boundary.

    Only identified users' positive gaps are used. EM is initialized by splitting them at
    `rule.gap_seconds`; the result is empty unless each side has at least two distinct gap values.
    Most iterations run on a fine-grained histogram, and the final ones on the exact gaps.
    """
    spark = events.sparkSession
    gap = F.col("gap_seconds")
    with Scratch(spark, "gaps") as scratch:
        slots = scratch.save(slots_with_seconds(filter_identified_events(events), rule))
        gaps = scratch.save(gap_counts(slots).filter(gap > 0))
        bins = gaps.groupBy(
            gap < rule.gap_seconds, F.floor(F.ln(gap) * BINS_PER_LOG_UNIT)
        )
        histogram = np.array(
            bins.agg(F.count("*"), *_moments(F.lit(1.0))).collect()
        ).reshape(-1, 6)
        is_short = histogram[:, 0]
        distinct_gaps = histogram[:, 2]
        moments = histogram[:, 3:]
        if min(distinct_gaps @ is_short, distinct_gaps @ (1 - is_short)) < 2:
            return create_literal_df(spark, [], RESULT_COLUMNS)
        mixture = _fit_exact(
            gaps, _fit_binned(moments, is_short, tolerance / 1000), tolerance
        )

    common_fields = {
        "gap_count": int(moments[:, 0].sum()),
        "suggested_gap_seconds": mixture.crossing_seconds(),
    }
    rows = [
        {"component": name, **component._asdict(), **common_fields}
        for name, component in mixture._asdict().items()
    ]
    return create_literal_df(spark, rows, RESULT_COLUMNS)


def _moments(weight: Column) -> list[Column]:
    return [
        F.sum(weight * F.col("count") * F.ln("gap_seconds") ** power)
        for power in range(3)
    ]


def _fit_binned(moments: np.ndarray, p_within: np.ndarray, tolerance: float) -> Mixture:
    bin_means = moments[:, 1] / moments[:, 0]
    mixture = Mixture.from_moments(np.array([p_within, 1 - p_within]) @ moments)
    for _ in range(MAX_BINNED_STEPS):
        p_within = (1 + np.tanh(mixture.log_odds(bin_means) / 2)) / 2
        prev = mixture
        mixture = Mixture.from_moments(np.array([p_within, 1 - p_within]) @ moments)
        if mixture.distance(prev) <= tolerance:
            break
    return mixture


def _fit_exact(gaps: DataFrame, mixture: Mixture, tolerance: float) -> Mixture:
    for _ in range(MAX_EXACT_STEPS):
        p_within = (1 + F.tanh(mixture.log_odds(F.ln("gap_seconds")) / 2)) / 2
        moments = gaps.agg(*_moments(p_within), *_moments(1 - p_within)).first()
        prev = mixture
        mixture = Mixture.from_moments(np.array(moments).reshape(2, 3))
        if mixture.distance(prev) <= tolerance:
            return mixture
    raise NotConverged(f"the gap mixture still moves after {MAX_EXACT_STEPS} steps")
