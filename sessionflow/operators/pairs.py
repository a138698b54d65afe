"""Exact co-occurrence counts for frequent item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.joins import skew_join
from sessionflow.operators.ranking import top_per_group
from sessionflow.runtime import materialize, get_shuffle_partitions

BASKET_ITEMS_PER_TASK = 100


def frequent_pairs(items: DataFrame, min_support: int = 2) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support` baskets.

    Takes distinct (`basket`, `item`) rows and returns `item_a` < `item_b` with `pair_baskets`.

    This is a set-overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item's
    suffix is its `min_support - 1` largest baskets and its prefix is the rest, so the prefixes of a
    frequent pair always overlap. Candidates come from prefixes only, so a crawler's huge basket
    yields none. Suffix baskets are then looked up for each candidate to make its count exact.
    """
    sizes = (
        items.groupBy("basket")
        .agg(F.count("*").alias("basket_size"))
        .filter("basket_size > 1")
    )
    sized_items = skew_join(items, sizes, "basket")
    largest_first = [F.desc("basket_size"), F.desc("basket")]
    suffixes = top_per_group(
        sized_items, ["item"], largest_first, min_support - 1, "size_rank"
    )
    suffixes = suffixes.select("basket", "item")
    prefix_matches = _join_on_prefixes(
        sized_items.join(suffixes, ["basket", "item"], "left_anti")
    )

    pair_key = ["item_a", "item_b"]
    candidates = prefix_matches.groupBy(*pair_key).agg(
        F.count("*").alias("pair_baskets")
    )
    candidates = materialize(candidates, "candidate-pairs")
    both_directions = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("partner")),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("partner")),
    )
    suffix_counts = (
        candidates.select(*pair_key, F.inline(both_directions))
        .join(suffixes, "item")
        .join(
            items.withColumnRenamed("item", "partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .groupBy(*pair_key)
        .agg(F.count_distinct("basket").alias("pair_baskets"))
    )
    return (
        candidates.unionByName(suffix_counts)
        .groupBy(*pair_key)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_support)
    )


def _join_on_prefixes(prefixes: DataFrame) -> DataFrame:
    """Self-join prefixes into one row per item pair and shared basket, salting large baskets."""
    num_salts = F.ceil(F.col("basket_size") / BASKET_ITEMS_PER_TASK)
    left = prefixes.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_salts).alias("salt"),
        F.col("item").alias("item_a"),
    )
    right = prefixes.select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        F.col("item").alias("item_b"),
    )
    return (
        left.repartition(
            get_shuffle_partitions(prefixes.sparkSession), "basket", "salt"
        )
        .join(right.hint("merge"), ["basket", "salt"])
        .filter(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b")
    )
