"""Product, brand and category reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.events import (
    category_paths,
    finite_price,
    has_type,
    revenue,
    time_form,
)
from sessionflow.functions.times import local_time, local_week
from sessionflow.operators.copies import count_duplicates
from sessionflow.operators.neighbours import with_lag_and_lead
from sessionflow.operators.pairs import frequent_pairs
from sessionflow.operators.ranking import top_per_group
from sessionflow.operators.runs import value_runs
from sessionflow.operators.slots import (
    SESSION_KEY,
    aggregate_session_details,
    with_slot,
)
from sessionflow.operators.timing import filter_identified_events
from sessionflow.reports.weekly import WEEK
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.runtime import materialize

VIEW_ORDER = ("event_second", "time_form", "product_id")


def _is_product_view() -> Column:
    return has_type("view") & F.col("product_id").isNotNull()


def get_product_views(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return identified users' distinct product views with their slot and row count (`copies`)."""
    views = filter_identified_events(events).filter(_is_product_view())
    timeline = views.withColumn("time_form", time_form()).select("user_id", *VIEW_ORDER)
    return with_slot(count_duplicates(timeline), rule)


def with_next_product(session_views: DataFrame) -> DataFrame:
    """Add `next_product_id` from the session's next view, or null for the last view."""
    with_neighbours = with_lag_and_lead(
        session_views, SESSION_KEY, "slot", VIEW_ORDER, F.col("product_id")
    )
    return with_neighbours.withColumnRenamed("next", "next_product_id").drop("previous")


def build_view_transitions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per pair of consecutive views of different products within a session."""
    identified_events = filter_identified_events(events).withColumn(
        "time_form", time_form()
    )
    keys = {name: F.col(name) for name in VIEW_ORDER}
    views = aggregate_session_details(
        identified_events, rule, keys, relevant=_is_product_view()
    )
    return (
        with_next_product(views.select(*SESSION_KEY, "slot", *VIEW_ORDER))
        .filter(F.col("product_id") != F.col("next_product_id"))
        .select(*SESSION_KEY, "product_id", "next_product_id")
    )


def viewed_next(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, count: int = 5
) -> DataFrame:
    """Return the top `count` products viewed directly after each product, by session count."""
    transition_counts = (
        build_view_transitions(events, rule)
        .distinct()
        .groupBy("product_id", "next_product_id")
        .agg(F.count("*").alias("session_count"))
    )
    order_cols = [F.desc("session_count"), "next_product_id"]
    top_transitions = top_per_group(
        transition_counts, ["product_id"], order_cols, count, "next_rank"
    )
    return top_transitions.select(
        "product_id", "next_rank", "next_product_id", "session_count"
    )


def bought_together(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, min_baskets: int = 2
) -> DataFrame:
    """Find product pairs purchased together in at least `min_baskets` sessions, with their lift."""
    product_key = {"product_id": F.col("product_id")}
    is_purchase = has_type("purchase") & F.isnotnull("product_id")
    basket_items = materialize(
        aggregate_session_details(
            filter_identified_events(events), rule, product_key, relevant=is_purchase
        )
        .select(
            F.struct(*SESSION_KEY).alias("basket"), F.col("product_id").alias("item")
        )
        .distinct(),
        "baskets",
    )
    support = basket_items.groupBy("item").count()
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("pair_baskets") / F.col("a_baskets") * total_baskets / F.col("b_baskets")
    )
    return (
        frequent_pairs(basket_items, min_baskets)
        .toDF("product_a", "product_b", "pair_baskets")
        .join(support.toDF("product_a", "a_baskets"), "product_a")
        .join(support.toDF("product_b", "b_baskets"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "a_baskets",
            "b_baskets",
            lift.alias("lift"),
        )
    )


def price_history(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Build price validity intervals per product, using the highest price seen in each second."""
    prices = (
        events.filter(F.col("product_id").isNotNull() & (finite_price() > 0))
        .groupBy("product_id", "event_second")
        .agg(
            F.max("price").alias("price"),
            F.count_if(has_type("purchase")).alias("purchase_count"),
        )
    )
    return value_runs(prices, "product_id", "price", "purchase_count").select(
        "product_id",
        local_time("from_second", rule.zone).alias("valid_from_kst"),
        local_time("to_second", rule.zone).alias("valid_to_kst"),
        "price",
        "purchase_count",
    )


def weekly_categories(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Roll up weekly events, users, buyers and revenue to every level of the category tree.

    Events are pre-aggregated by week, user and category code before exploding the code's ancestors.
    """
    metric_cols = ("event_count", "purchases", "revenue")
    return (
        events.withColumn(WEEK, local_week("event_second", rule.zone))
        .groupBy(WEEK, "user_id", "category_code")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(has_type("purchase")).alias("purchases"),
            F.sum(revenue()).alias("revenue"),
        )
        .select("*", F.posexplode(category_paths()).alias("level", "category_path"))
        .groupBy(WEEK, "category_path", (F.col("level") + 1).alias("depth"), "user_id")
        .agg(*sum_columns(*metric_cols))
        .groupBy(WEEK, "category_path", "depth")
        .agg(
            *sum_columns("event_count"),
            F.count("user_id").alias("active_users"),
            F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
            *sum_columns("revenue"),
        )
    )


def weekly_top_brands(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, count: int = 10
) -> DataFrame:
    """Return each week's top brands by active users, with their overall rank in the previous week.

    The previous rank is one plus the number of higher-ranked brands, so it can be computed with a
    parallel count instead of a full sort of the week's brands.
    """
    weekly_brands = materialize(
        events.withColumn("brand", F.lower(F.trim("brand")))
        .filter(F.col("brand") != "")
        .groupBy(local_week("event_second", rule.zone).alias(WEEK), "brand")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.sum(revenue()).alias("revenue"),
        ),
        "weekly-brands",
    )
    top_brands = top_per_group(
        weekly_brands, [WEEK], [F.desc("active_users"), "brand"], count, "brand_rank"
    )
    sort_key = F.struct((-F.col("active_users")).alias("fewer_users"), "brand")
    prev_week_brands = weekly_brands.select(
        F.date_add(WEEK, 7).alias(WEEK), "brand", sort_key.alias("own")
    )
    # At most `count` rows per week, so this is small enough to broadcast.
    prev_sort_keys = top_brands.select(WEEK, "brand").join(
        prev_week_brands, [WEEK, "brand"]
    )
    prev_ranks = (
        prev_week_brands.select(WEEK, F.col("own").alias("rival"))
        .join(F.broadcast(prev_sort_keys), WEEK)
        .groupBy(WEEK, "brand")
        .agg(
            F.count_if(F.col("rival") <= F.col("own"))
            .cast("int")
            .alias("previous_rank")
        )
    )
    return top_brands.join(prev_ranks, [WEEK, "brand"], "left").select(
        WEEK, "brand_rank", "brand", "active_users", "revenue", "previous_rank"
    )
