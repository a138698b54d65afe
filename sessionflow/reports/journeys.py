"""In-session behaviour and path-to-purchase reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import before, so_far, sum_columns
from sessionflow.functions.events import has_type, revenue, time_form, top_category
from sessionflow.functions.sessions import opens_session
from sessionflow.functions.times import WEEK_SECONDS, floor_div, local_time, week_start
from sessionflow.operators.neighbours import with_lag_and_lead
from sessionflow.operators.sessionize import LEADING_TIE_BREAKERS
from sessionflow.operators.slots import (
    SESSION_KEY,
    aggregate_session_details,
    aggregate_sessions,
    with_slot,
)
from sessionflow.operators.timing import filter_identified_events
from sessionflow.reports.weekly import WEEK
from sessionflow.rule import DEFAULT_RULE, SessionRule

SESSION_START, SESSION_END = "(start)", "(end)"


def _event_second_if_type(*event_types: str) -> Column:
    return F.when(has_type(*event_types), F.col("event_second"))


def funnel(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count sessions in the ordered view-cart-purchase funnel by start week and top-level category.

    Views and purchases are reduced to one row per slot and category, and carts to one per second.
    """
    stages = aggregate_session_details(
        events,
        rule,
        keys={"top_category": top_category(), "cart": _event_second_if_type("cart")},
        aggregates=[
            F.min(_event_second_if_type("view")).alias("viewed"),
            F.max(_event_second_if_type("purchase")).alias("purchased"),
        ],
        relevant=has_type("view", "cart", "purchase"),
    )
    funnel_key = (*SESSION_KEY, "top_category")
    cart_after_view = F.when(F.col("cart") >= F.col("viewed"), F.col("cart"))
    return (
        stages.withColumn(
            "viewed", F.min("viewed").over(Window.partitionBy(*funnel_key))
        )
        .filter(F.col("viewed").isNotNull())
        .groupBy(*funnel_key, week_start("session_start_time_kst").alias(WEEK))
        .agg(
            F.min(cart_after_view).alias("carted"),
            F.max("purchased").alias("purchased"),
        )
        .groupBy(WEEK, "top_category")
        .agg(
            F.count("*").alias("view_sessions"),
            F.count("carted").alias("cart_sessions"),
            F.count_if(F.col("purchased") >= F.col("carted")).alias(
                "purchase_sessions"
            ),
        )
    )


def category_transitions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count top-level category transitions between consecutive events, plus session entries and exits.

    Rows with the same user and sort key are pre-aggregated: n rows yield n - 1 self-transitions.
    """
    order_cols = ("event_second", *LEADING_TIE_BREAKERS, "category_id", "category_code")
    event_counts = (
        events.withColumn("event_time", time_form())
        .groupBy("user_id", *order_cols)
        .count()
    )
    categorized = with_slot(event_counts, rule).withColumn("category", top_category())
    with_neighbours = with_lag_and_lead(
        categorized,
        ["user_id"],
        "slot",
        order_cols,
        F.struct("event_second", "category"),
    )

    def build_transition(source: Column, target: Column, count: Column) -> Column:
        return F.struct(
            source.alias("from_category"),
            target.alias("to_category"),
            count.cast("long").alias("transition_count"),
        )

    category = F.col("category")
    event_second = F.col("event_second")
    is_session_start = opens_session(
        event_second - F.col("previous.event_second"), rule.gap_seconds
    )
    is_session_end = opens_session(
        F.col("next.event_second") - event_second, rule.gap_seconds
    )
    source = F.when(is_session_start, SESSION_START).otherwise(
        F.col("previous.category")
    )
    transitions = F.array(
        build_transition(source, category, F.lit(1)),
        build_transition(category, category, F.col("count") - 1),
        build_transition(category, F.lit(SESSION_END), is_session_end),
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_category"))
    return (
        with_neighbours.select(F.inline(transitions))
        .filter(F.col("transition_count") > 0)
        .groupBy("from_category", "to_category")
        .agg(*sum_columns("transition_count"))
        .withColumn("transition_share", F.col("transition_count") / outgoing_total)
    )


def landing_products(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate sessions, bounces, converting sessions and revenue by landing product."""
    sessions = aggregate_sessions(
        events,
        rule,
        landing=(
            F.min,
            F.struct("event_second", time_form(), "event_type", "product_id"),
        ),
        bought=(F.max, has_type("purchase")),
        revenue=(F.sum, revenue()),
    )
    return sessions.groupBy("landing.product_id").agg(
        F.count("*").alias("session_count"),
        F.count_if(F.col("event_count") == 1).alias("bounce_sessions"),
        F.count_if("bought").alias("buying_sessions"),
        *sum_columns("revenue"),
    )


def abandoned_carts(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    recovery_seconds: int = WEEK_SECONDS,
) -> DataFrame:
    """Find products left in the cart at session end, with the time of any recovery purchase.

    An abandoned product has no later purchase in its own session, so its recovery is the first
    purchase in any later session. A running minimum finds it without a range join.
    """
    timestamp_aggs = {
        "carted": (F.max, _event_second_if_type("cart")),
        "cleared": (F.max, _event_second_if_type("purchase", "remove_from_cart")),
        "purchased": (F.min, _event_second_if_type("purchase")),
    }
    product_slots = aggregate_session_details(
        filter_identified_events(events),
        rule,
        keys={"product_id": F.col("product_id")},
        aggregates=[
            agg_fn(column).alias(name)
            for name, (agg_fn, column) in timestamp_aggs.items()
        ],
        relevant=has_type("cart", "purchase", "remove_from_cart")
        & F.isnotnull("product_id"),
    )
    latest_first_window = Window.partitionBy("user_id", "product_id").orderBy(
        F.desc("session_seq")
    )
    carted_at = F.col("carted")
    cleared_at = F.col("cleared")
    next_purchase_at = F.col("bought_later")
    recovered_at = F.when(
        next_purchase_at - carted_at <= recovery_seconds, next_purchase_at
    )
    return (
        product_slots.groupBy(*SESSION_KEY, "session_start_time_kst", "product_id")
        .agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in timestamp_aggs.items())
        )
        .withColumn(
            "bought_later", F.min("purchased").over(before(latest_first_window))
        )
        .filter(
            carted_at.isNotNull() & (cleared_at.isNull() | (cleared_at < carted_at))
        )
        .select(
            "user_id",
            "session_start_time_kst",
            "product_id",
            local_time(carted_at, rule.zone).alias("last_cart_kst"),
            local_time(recovered_at, rule.zone).alias("recovered_kst"),
        )
    )


def purchase_lead_up(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    lookback_seconds: int = WEEK_SECONDS,
) -> DataFrame:
    """Count the buyer's views of the product and their sessions in each purchase's lookback window.

    Time is split into blocks of `lookback_seconds`, so a window spans a suffix of one block and a
    prefix of the next. Forward and backward running aggregates per block resolve each purchase
    with two lookups, avoiding a range join between views and purchases.
    """
    user_product_key = ("user_id", "product_id")
    event_second = F.col("event_second")

    def explode_block_positions(
        forward_bound: Column, backward_bound: Column
    ) -> Column:
        positions = [
            F.struct(
                floor_div(bound, lookback_seconds).alias("block"),
                F.lit(direction).alias("direction"),
                (bound * direction).alias("position"),
            )
            for bound, direction in ((forward_bound, 1), (backward_bound, -1))
        ]
        return F.inline(F.array(positions))

    def filter_purchased_products(df: DataFrame) -> DataFrame:
        purchased_keys = (
            df.filter(~F.col("viewed")).select(*user_product_key).distinct()
        )
        return df.join(purchased_keys, list(user_product_key), "left_semi")

    events_per_second = aggregate_session_details(
        filter_identified_events(events),
        rule,
        keys={
            "product_id": F.col("product_id"),
            "second": event_second,
            "viewed": has_type("view"),
        },
        relevant=has_type("view", "purchase") & F.isnotnull("product_id"),
        narrow=filter_purchased_products,
    )
    is_view = F.col("viewed")
    timestamp = F.col("second")
    views_and_lookups = events_per_second.select(
        *user_product_key,
        F.when(is_view, timestamp).alias("event_second"),
        F.when(is_view, F.col("event_count")).alias("count"),
        F.when(is_view, F.col("session_seq")).alias("session_seq"),
        F.when(~is_view, timestamp).alias("purchased"),
        explode_block_positions(
            timestamp,
            F.when(is_view, timestamp).otherwise(timestamp - lookback_seconds),
        ),
    )

    # Views sort before a lookup at the same position, so both lookback bounds are inclusive.
    block_window = Window.partitionBy(*user_product_key, "block", "direction").orderBy(
        "position", "purchased"
    )
    session_seq = F.col("session_seq")
    prev_session_seq = F.last(session_seq, ignorenulls=True).over(before(block_window))
    is_new_session = session_seq.isNotNull() & ~session_seq.eqNullSafe(prev_session_seq)
    running_aggs = {
        "views": F.sum("count"),
        "sessions": F.count_if("new_session"),
        "first_view": F.min(event_second),
        "last_view": F.max(event_second),
        "session_at_edge": F.first(session_seq, ignorenulls=True),
    }
    partial_aggs = (
        views_and_lookups.withColumn("new_session", is_new_session)
        .withColumns(
            {name: agg.over(so_far(block_window)) for name, agg in running_aggs.items()}
        )
        .filter(F.col("purchased").isNotNull())
    )
    boundary_seq = F.col("session_at_edge")
    is_double_counted = (F.count(boundary_seq) == 2) & (
        F.min(boundary_seq) == F.max(boundary_seq)
    )
    return (
        partial_aggs.groupBy(*user_product_key, "purchased")
        .agg(
            local_time("purchased", rule.zone).alias("purchase_time_kst"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("view_count"),
            (F.sum("sessions") - is_double_counted.cast("long")).alias("view_sessions"),
            local_time(F.min("first_view"), rule.zone).alias("first_view_kst"),
            local_time(F.max("last_view"), rule.zone).alias("last_view_kst"),
        )
        .drop("purchased")
    )
