"""Recommend products that a user has not interacted with yet.

A user is modelled as choosing a category by affinity, then a product within it by popularity.
Affinity is learned from their views, cart additions and purchases, and is smoothed towards a global
prior.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_if, sum_columns
from sessionflow.functions.events import has_type
from sessionflow.functions.times import local_date
from sessionflow.operators.copies import expand_duplicates
from sessionflow.operators.joins import skew_join
from sessionflow.operators.ranking import rank_by_count, top_per_group
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import Scratch

CART_INTEREST, PURCHASE_INTEREST = 2, 3
# Weight of the global prior, as an equivalent number of viewed products.
PRIOR_INTEREST = 5
# A crawler has seen most of the catalogue, so its candidates are split across tasks to avoid skew.
POSITIONS_PER_TASK = 10_000


def exclude_last_days(
    events: DataFrame, days: int, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return training events by holding out the last `days` local days of the data."""
    max_date: date | None = events.agg(
        local_date(F.max("event_second"), rule.zone)
    ).first()[0]
    return events.filter(
        local_date("event_second", rule.zone) <= F.date_sub(F.lit(max_date), days)
    )


def recommend_products(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each user's `top_k` unseen products, scored by the probability of being chosen next.

    The result is exact without scoring the whole catalogue. Products are ranked by popularity in
    two scopes: within their category and globally. If a user has seen n products in a scope, its
    best unseen products are among the first n + `top_k`.
    """
    scratch = Scratch(events.sparkSession, "recommend")
    interest = (
        F.when(has_type("purchase"), PURCHASE_INTEREST)
        .when(has_type("cart"), CART_INTEREST)
        .otherwise(1)
    )
    interactions = scratch.save(
        events.dropna(subset=["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(
            F.max(interest).alias("interest"), F.min("category_id").alias("category_id")
        )
    )
    products = scratch.save(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("users"), F.min("category_id").alias("category_id"))
        .select("product_id", "users", F.explode(_ranking_scopes()).alias("shelf"))
    )
    ranked_products = scratch.save(_rank_products_by_scope(products))

    # The global scope holds the user's total interest; only category scopes contribute affinity.
    is_global = F.col("shelf.is_shop")
    total_interest = sum_if(is_global, "interest").over(Window.partitionBy("user_id"))
    affinity = F.when(is_global, 0).otherwise(F.col("interest"))
    raw_score = affinity * F.col("shelf_share") + PRIOR_INTEREST * F.col("shop_share")
    user_scopes = (
        interactions.join(products, "product_id")
        .groupBy("user_id", "shelf")
        .agg(*sum_columns("interest"), (F.count("*") + top_k).alias("copies"))
        .withColumn("all_interest", total_interest + PRIOR_INTEREST)
    )
    candidates = (
        expand_duplicates(user_scopes, chunk=POSITIONS_PER_TASK)
        .withColumn("position", F.col("copy_no") + 1)
        .join(ranked_products, ["shelf", "position"])
        .groupBy("user_id", "product_id")
        .agg(F.max(raw_score / F.col("all_interest")).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], top_k, "rec_rank"
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def _ranking_scopes() -> Column:
    """Return a product's global and category scopes. Uncategorized products share one scope."""
    null_category = F.lit(None).cast("long").alias("category_id")
    return F.array(
        F.struct(F.lit(True).alias("is_shop"), null_category),
        F.struct(F.lit(False).alias("is_shop"), "category_id"),
    )


def _rank_products_by_scope(products: DataFrame) -> DataFrame:
    """Rank products per scope (`shelf`), with their share of the scope and global user counts."""
    scope_totals = products.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    global_total = products.filter("shelf.is_shop").agg(F.sum("users")).scalar()
    ranked = rank_by_count(products, "shelf", "users", "product_id")
    return skew_join(ranked, scope_totals, "shelf").select(
        "shelf",
        "position",
        "product_id",
        (F.col("users") / F.col("shelf_users")).alias("shelf_share"),
        (F.col("users") / global_total).alias("shop_share"),
    )
