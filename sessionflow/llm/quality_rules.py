"""Rule-based quality filtering with adaptive limits per language and source.

A fixed threshold tuned for English prose would reject code forums for their symbols and Finnish
for its long words. Instead, a quantile sketch of each measure is built per language and source
over the whole corpus. Limits are derived from the sketches and joined to the documents by group.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.corpus import row_key, ensure_min_partitions, without
from sessionflow.llm.quantiles import merge, quantiles, sketch
from sessionflow.llm.text_counts import COUNTS, line_count, text_counts
from sessionflow.runtime import materialize


@dataclass(frozen=True)
class Measure:
    """A quality metric, `count / per`, and its allowed deviation from the group median.

    The margin is `reach` times the distance from the median to the `tail` quantile, which must be
    low enough to exclude low-quality documents. `fallback_margin` applies only to groups where
    that quantile equals the median.
    """

    count: str
    tail: float
    reach: float
    fallback_margin: float
    two_sided: bool = False
    per: str = "n_words"

    @property
    def ratio(self) -> Column:
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    `groups` lists the grouping columns from coarsest to finest. A group with fewer than
    `min_group_rows` rows falls back to the limits of its parent group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    groups: tuple[str, ...] = ("lang", "source")
    min_group_rows: int = 100
    measures: tuple[Measure, ...] = (
        Measure("word_chars", tail=0.75, reach=12, fallback_margin=1.5, two_sided=True),
        Measure("n_symbols", tail=0.6, reach=20, fallback_margin=0.1),
        Measure("n_dup_lines", tail=0.95, reach=4, fallback_margin=0.3, per="n_lines"),
        Measure("n_repeat_words", tail=0.95, reach=6, fallback_margin=0.35),
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the base rules and its group's adaptive limits.

    Returns one row per input row with `doc_id`, the text counts, `base_failed`, `kept`, `outliers`
    and `row_key`.

    A text fails the base rules if it has too few words or too many repeated words, so null and
    empty texts fail. Other texts are kept unless `outliers` lists a measure outside its limits,
    which are inclusive. A null language or source forms its own group. Duplicate rows are counted
    separately and null ids pass through. Empty input returns an empty DataFrame.
    """
    group_key = F.array(*(F.col(name).cast("string") for name in rules.groups)).cast(
        "array<string>"
    )
    counts = text_counts(
        ensure_min_partitions(documents.select("doc_id", "text", *rules.groups)),
        "doc_id",
        row_key(*rules.groups).alias("row_key"),
        group_key.alias("group"),
        line_count().alias("n_lines"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    counts = materialize(counts.withColumn("base_failed", base_failed), "text-counts")
    sketches = materialize(
        measure_sketches(counts.filter(~F.col("base_failed")), rules), "sketches"
    )
    limits_by_measure = F.map_from_entries(
        F.collect_list(F.struct("measure", F.struct("low", "high")))
    )
    limits = (
        adaptive_limits(sketches, rules)
        .groupBy("group")
        .agg(limits_by_measure.alias("limits"))
    )

    def flag_outlier(measure: Measure) -> Column:
        bounds = F.try_element_at("limits", F.lit(measure.count))
        return F.when(
            ~measure.ratio.between(bounds["low"], bounds["high"]), measure.count
        )

    # Materialize the limits so Spark knows their size and can broadcast them or split skewed groups.
    return (
        counts.join(materialize(limits, "limits"), "group", "left")
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.measures)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .select("doc_id", *COUNTS, "base_failed", "kept", "outliers", "row_key")
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`."""
    rejected = evaluate_quality(documents, rules).filter(~F.col("kept"))
    return without(documents, rejected, row_key(*rules.groups))


def measure_sketches(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a quantile sketch for each `group` and `measure`."""
    ratios = [
        expr
        for measure in rules.measures
        for expr in (F.lit(measure.count), measure.ratio)
    ]
    values = counts.select(
        "group", F.explode(F.create_map(*ratios)).alias("measure", "value")
    )
    return sketch(values, ["group", "measure"], "value")


def adaptive_limits(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the `low` and `high` limits for each `group` and `measure`.

    Uses the finest grouping level with at least `min_group_rows` rows, or else the whole corpus.
    """
    depths = range(len(rules.groups) + 1)
    scope = F.explode(F.array(*(F.slice("group", 1, depth) for depth in depths)))
    keys = ["scope", "measure"]

    def lookup_setting(name: str) -> Column:
        pairs = ((measure.count, getattr(measure, name)) for measure in rules.measures)
        return F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
            F.col("measure")
        ]

    merged = merge(sketches.withColumn("scope", scope), keys)
    median, tail = F.col("median"), F.col("tail")
    adaptive_margin = lookup_setting("reach") * (tail - median)
    margin = F.when(tail > median, adaptive_margin).otherwise(
        lookup_setting("fallback_margin")
    )
    low = F.when(lookup_setting("two_sided"), median - margin).otherwise(0.0)
    candidates = (
        quantiles(merged, keys, median=0.5, tail=lookup_setting("tail"))
        .filter((F.col("weight") >= rules.min_group_rows) | (F.size("scope") == 0))
        .select(
            *keys,
            F.struct(low.alias("low"), (median + margin).alias("high")).alias("limit"),
        )
    )
    return (
        sketches.select("group", "measure")
        .distinct()
        .withColumn("scope", scope)
        .join(candidates, keys)
        .groupBy("group", "measure")
        .agg(F.max_by("limit", F.size("scope")).alias("limit"))
        .select("group", "measure", "limit.*")
    )
