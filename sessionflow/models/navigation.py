"""Product graph models built from transitions between consecutive product views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_if, sum_columns
from sessionflow.functions.events import has_type
from sessionflow.graph.communities import modularity_communities
from sessionflow.graph.embedding import dot, embed_nodes
from sessionflow.graph.grid import Grid
from sessionflow.graph.linear import solve_fixed_point
from sessionflow.operators.joins import skew_join
from sessionflow.operators.slots import SESSION_KEY, SLOT_KEY, build_session_slots
from sessionflow.operators.timing import filter_identified_events
from sessionflow.reports.products import (
    get_product_views,
    build_view_transitions,
    with_next_product,
)
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize


def build_transition_graph(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, both_ways: bool = False
) -> DataFrame:
    """Build an edge list whose `weight` counts view transitions from `source` to `target`."""
    cols = ["product_id", "next_product_id"]
    directions = (
        F.stack(F.lit(2), *cols, *cols[::-1]) if both_ways else F.stack(F.lit(1), *cols)
    )
    edges = build_view_transitions(events, rule).select(
        directions.alias("source", "target")
    )
    return materialize(
        edges.groupBy("source", "target").agg(F.count("*").alias("weight")), "steps"
    )


def navigation_rank(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute PageRank on the transition graph; `tolerance` bounds each score's relative error.

    Dangling nodes redistribute rank uniformly, as teleportation does, so they only rescale the
    scores. Their contribution is omitted from the iteration and restored by a final normalization.
    """
    edges = build_transition_graph(events, rule)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transition_matrix = skew_join(edges, out_weights, "source").withColumn(
        "weight", damping * F.col("weight") / F.col("leaving")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    ranks = solve_fixed_point(
        nodes.withColumn("base", F.lit(1.0)), transition_matrix, tolerance / 2
    )
    score = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return ranks.select(F.col("node").alias("product_id"), score.alias("score"))


def purchase_chance(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the probability that a random walk from each product ends in a purchase.

    The walk is an absorbing Markov chain. Every view up to a session's first purchase contributes
    one transition: to the next viewed product or, for the last view, to the session's outcome.
    Self-loops only delay absorption, so they are counted but excluded from the linear system.
    """
    purchase_second = F.when(has_type("purchase"), F.col("event_second"))
    session_slots = build_session_slots(
        filter_identified_events(events), rule, purchased=(F.min, purchase_second)
    ).select(
        *SLOT_KEY,
        "session_seq",
        F.min("purchased").over(Window.partitionBy(*SESSION_KEY)).alias("purchased"),
    )
    has_purchase = F.col("purchased").isNotNull()
    views = get_product_views(events, rule).join(session_slots, list(SLOT_KEY))
    transitions = materialize(
        with_next_product(
            views.filter(~has_purchase | (F.col("event_second") <= F.col("purchased")))
        )
        .groupBy(
            F.col("product_id").alias("node"), F.col("next_product_id").alias("next")
        )
        .agg(
            F.sum("copies").alias("move_count"),
            F.count("*").alias("moves"),
            F.count_if(has_purchase & F.col("next_product_id").isNull()).alias(
                "purchases"
            ),
        ),
        "moves",
    )
    is_outgoing = ~F.col("next").eqNullSafe(F.col("node"))
    products = transitions.groupBy("node").agg(
        *sum_columns("move_count", "purchases"),
        sum_if(is_outgoing, "moves").alias("leaving"),
    )
    edges = skew_join(
        transitions.filter(F.col("next") != F.col("node")), products, "node"
    ).selectExpr("next AS source", "node AS target", "moves / leaving AS weight")
    base = products.selectExpr("node", "purchases / leaving AS base")
    return products.join(solve_fixed_point(base, edges, tolerance), "node").selectExpr(
        "node AS product_id",
        "move_count",
        "least(greatest(value, 0D), 1D) AS purchase_chance",
    )


def product_communities(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Detect connected communities of co-viewed products using only the transition graph."""
    communities = modularity_communities(
        build_transition_graph(events, rule, both_ways=True)
    )
    return communities.toDF("product_id", "community_id")


def product_embeddings(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, dimensions: int = 32
) -> DataFrame:
    """Return each viewed product's embedding, closest substitute and suggested category.

    The substitute is the most similar of the products viewed directly before or after it. These
    neighbours also vote on the category, weighted by similarity and transition count. A product's
    own category is excluded, so the vote can impute a missing category or flag an incorrect one.
    An isolated product gets an embedding unrelated to the others, and no substitute or category.
    """
    edges = build_transition_graph(events, rule, both_ways=True)
    # Downweight popular products, which are adjacent to most others and so carry little signal.
    in_weights = edges.groupBy("target").agg(F.sum("weight").alias("traffic"))
    normalized_edges = skew_join(edges, in_weights, "target").withColumn(
        "weight", F.col("weight") / F.sqrt("traffic")
    )
    viewed = (
        events.filter(has_type("view"))
        .select(F.col("product_id").alias("target"))
        .dropna()
    )
    self_loops = viewed.distinct().join(in_weights, "target", "left_anti")
    self_loops = self_loops.selectExpr("target AS source", "target", "1D AS weight")
    embeddings = embed_nodes(
        normalized_edges.select(self_loops.columns).union(self_loops), dimensions
    )
    categories = (
        events.dropna(subset=["product_id", "category_id"])
        .groupBy(F.col("product_id").alias("target"))
        .agg(F.min("category_id").alias("category_id"))
    )
    pairs = Grid(events.sparkSession, embeddings.count()).join(
        edges,
        source=embeddings.toDF("source", "own"),
        target=embeddings.toDF("target", "other").join(categories, "target", "left"),
    )
    similarity = dot("own", "other").alias("similarity")
    neighbours = materialize(
        pairs.select("source", "target", "weight", "category_id", similarity),
        "similarities",
    )
    substitutes = neighbours.groupBy("source").agg(
        F.min_by("target", F.struct(-F.col("similarity"), "target")).alias(
            "substitute_product_id"
        ),
        F.max("similarity").alias("substitute_similarity"),
    )
    top_category = F.min_by("category_id", F.struct(-F.col("votes"), "category_id"))
    suggestions = (
        neighbours.filter(F.col("category_id").isNotNull())
        .groupBy("source", "category_id")
        .agg(F.sum(F.col("weight") * F.col("similarity") ** 3).alias("votes"))
        .groupBy("source")
        .agg(top_category.alias("suggested_category_id"))
    )
    return (
        embeddings.toDF("source", "embedding")
        .join(substitutes, "source", "left")
        .join(suggestions, "source", "left")
        .withColumnRenamed("source", "product_id")
    )
