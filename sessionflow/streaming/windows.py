"""Stateful views of `ClassifiedMessageStore.on_time_events`. Rows are emitted once, when final."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import sum_columns
from sessionflow.functions.events import has_type, revenue
from sessionflow.functions.times import local_time
from sessionflow.rule import DEFAULT_RULE, SessionRule

CART_SALTS = 8


def closed_sessions(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Emit each session's start, end, event count and revenue once its inactivity gap elapses."""
    # Shorten the gap: Spark merges events exactly one gap apart, but the rule splits them.
    gap_duration = f"{rule.gap_seconds * 1000 - 500} milliseconds"
    return (
        events.groupBy("user_id", F.session_window("event_instant", gap_duration))
        .agg(
            local_time(F.min("event_second"), rule.zone).alias(
                "session_start_time_kst"
            ),
            local_time(F.max("event_second"), rule.zone).alias("session_end_time_kst"),
            F.count("*").alias("event_count"),
            F.sum(revenue()).alias("revenue"),
        )
        .drop("session_window")
    )


def sliding_activity(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    length: str = "60 minutes",
    every: str = "15 minutes",
) -> DataFrame:
    """Compute exact user, event and purchase counts over sliding windows.

    Aggregating by user first keeps the state to one small row per window and user, distributed
    across the cluster, instead of one set of users per window.
    """
    window_start = local_time(F.unix_seconds("window.start"), rule.zone)
    return (
        events.groupBy(F.window("event_instant", length, every), "user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(has_type("purchase")).alias("purchase_count"),
        )
        .groupBy("window")
        .agg(
            F.count("user_id").alias("active_users"),
            *sum_columns("event_count", "purchase_count"),
        )
        .select(window_start.alias("window_start_kst"), "*")
        .drop("window")
    )


def cart_timeouts(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    timeout_seconds: int = 1800,
    salts: int = CART_SALTS,
) -> DataFrame:
    """Return cart events with no purchase for the same user and product within the timeout.

    Purchases are deduplicated to one per second, so join fan-out is bounded by the timeout rather
    than by traffic. Streaming joins have no adaptive skew handling, so carts are salted and
    purchases are replicated across all salts.
    """
    valid_df = events.dropna(subset=["user_id", "product_id"])
    carts_df = valid_df.filter(has_type("cart")).select(
        "message_id",
        "user_id",
        "product_id",
        "event_instant",
        F.pmod(F.hash("message_id"), salts).alias("salt"),
    )
    purchases_df = valid_df.filter(has_type("purchase")).select(
        "user_id", "product_id", "event_instant"
    )
    salted_purchases_df = purchases_df.dropDuplicates().select(
        F.col("user_id").alias("buyer_id"),
        F.col("product_id").alias("bought_id"),
        F.col("event_instant").alias("bought_at"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("bought_salt"),
    )
    join_condition = F.expr(
        f"""user_id = buyer_id AND product_id = bought_id AND salt = bought_salt
        AND bought_at >= event_instant
        AND bought_at <= event_instant + INTERVAL {timeout_seconds} SECONDS"""
    )
    cart_time = local_time(F.unix_seconds("event_instant"), rule.zone).alias(
        "cart_time_kst"
    )
    return (
        carts_df.join(salted_purchases_df, join_condition, "left")
        .filter(F.col("bought_at").isNull())
        .select("message_id", "user_id", "product_id", cart_time)
    )
