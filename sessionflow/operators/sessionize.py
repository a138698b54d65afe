"""Add the gap, new-session flag, session number, session start and session id to each event.

Sessions are numbered on the much smaller activity slot aggregates. Each slot then becomes a header
row with its session columns and the time of the user's last event before the slot. The header sorts
ahead of the slot's events, so a window can forward-fill the session columns and seed `lag`. Full
rows are shuffled and sorted once, by user and slot, and no task holds a user's entire history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.aggregates import so_far
from sessionflow.functions.sessions import opens_session, session_id
from sessionflow.functions.times import floor_div, local_time, to_timestamp_ntz
from sessionflow.operators.copies import count_duplicates, expand_duplicates
from sessionflow.operators.joins import null_safe_join
from sessionflow.operators.layout import Layout, repartition_by_layout
from sessionflow.operators.slots import (
    SLOT_KEY,
    aggregate_activity_slots,
    number_sessions,
    slot_local_date,
    with_slot,
)
from sessionflow.rule import DEFAULT_RULE, SessionRule
from sessionflow.schema import DAY

# Events in the same second are ordered by these columns first, then by the rest in schema order.
LEADING_TIE_BREAKERS = ("event_time", "event_type", "product_id", "user_session")

# Slots with more events than this are salted. The list of hot slots is broadcast, so it is capped
# to the largest ones; any others are sorted unsalted, with the same result.
HOT_SLOT_EVENTS = 20_000
MAX_CROWDED_SLOTS = 50_000

_SESSION_COLUMNS = ("session_seq", "session_start_time_kst")


def sessionize(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    *,
    tie_breakers: Sequence[str] | None = None,
    carry: DataFrame | None = None,
    crowded_slot_events: int | None = HOT_SLOT_EVENTS,
) -> DataFrame:
    """Sessionize events, replacing `event_second` with the session table's nine derived columns.

    All rows are kept, including duplicates, and null user ids are treated as one user.
    `tie_breakers` orders events within the same second and defaults to all columns. `carry` holds
    session state from earlier events; see `number_sessions`. If there are no hot slots, pass None
    for `crowded_slot_events` to skip salting and get a smaller query plan.
    """
    sessionized = sessionize_from_slots(
        events,
        aggregate_activity_slots(events, rule),
        rule,
        tie_breakers=tie_breakers,
        carry=carry,
        crowded_slot_events=crowded_slot_events,
    )
    return sessionized.withColumn(DAY, F.col(DAY).cast("string"))


def sessionize_from_slots(
    events: DataFrame,
    slots: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    *,
    tie_breakers: Sequence[str] | None = None,
    carry: DataFrame | None = None,
    crowded_slot_events: int | None = HOT_SLOT_EVENTS,
    layout: Layout | None = None,
) -> DataFrame:
    """Like `sessionize`, but use precomputed activity slots and keep the day column as a date.

    With a `layout`, each partition holds the rows of one output file, sorted by user and time and
    ready to write. Rows with a null `event_second` pass through with a null day and session.
    """
    payload_cols = [name for name in events.columns if name != "event_second"]
    order = list(
        default_tie_breakers(payload_cols) if tie_breakers is None else tie_breakers
    )
    df = _salt_hot_slots(with_slot(events, rule), slots, order, crowded_slot_events)
    headers = _build_slot_headers(slots, rule, carry, crowded_slot_events)
    df = df.unionByName(headers, allowMissingColumns=True)

    day = slot_local_date(rule)
    keys = [*SLOT_KEY, "lane"]
    if layout:
        df = repartition_by_layout(df, layout, day, F.hash(*SLOT_KEY) + F.col("lane"))
        keys.append("file")

    second = F.col("event_second")
    window = Window.partitionBy(*keys).orderBy("event_second", *order)
    window_cols = {
        **{name: F.first(name).over(so_far(window)) for name in _SESSION_COLUMNS},
        "prev_second": F.when(F.col("lane") > 0, second).otherwise(
            F.lag(second).over(window)
        ),
    }
    gap = second - F.col("prev_second")
    return (
        df.withColumns(window_cols)
        .filter(F.col("header").isNull())
        .select(
            *payload_cols,
            to_timestamp_ntz(second).alias("event_time_utc"),
            local_time(second, rule.zone).alias("event_time_kst"),
            local_time("prev_second", rule.zone).alias("prev_event_time_kst"),
            gap.alias("gap_seconds"),
            opens_session(gap, rule.gap_seconds).cast("int").alias("is_new_session"),
            *_SESSION_COLUMNS,
            F.when(second.isNotNull(), session_id()).alias("generated_session_id"),
            day.alias(DAY),
        )
    )


def default_tie_breakers(columns: Sequence[str]) -> list[str]:
    """Return a sort order for a user's events under which only exact duplicates tie."""
    leading = [name for name in LEADING_TIE_BREAKERS if name in columns]
    return leading + [name for name in columns if name not in (*leading, "user_id")]


def _salt_count(count_col: str, threshold: int) -> Column:
    return F.ceil(F.col(count_col) / threshold)


def _build_slot_headers(
    slots: DataFrame, rule: SessionRule, carry: DataFrame | None, threshold: int | None
) -> DataFrame:
    """Build one header row per slot and salt value."""
    salt = F.lit(0)
    if threshold:
        salt = F.explode(F.sequence(salt, _salt_count("event_count", threshold) - 1))
    return number_sessions(
        slots.filter(F.col("first_second").isNotNull()), rule, carry
    ).select(
        *SLOT_KEY,
        F.col("prev_second").alias("event_second"),
        "session_seq",
        "session_start_time_kst",
        F.lit(True).alias("header"),
        salt.alias("lane"),
    )


def _salt_hot_slots(
    df: DataFrame, slots: DataFrame, order: Sequence[str], threshold: int | None
) -> DataFrame:
    """Add the salt column `lane`, which is 0 except in hot slots.

    Mass duplicates, or many events with the same timestamp, can skew much of the log into one slot.
    Only the first event of each second depends on adjacent rows; the rest have a gap of 0 and can
    go to any partition. The first event per second and salt is therefore moved to salt 0, and the
    rest stay distributed. With no hot slots, adaptive query execution prunes this without a scan.
    """
    default_salt = F.lit(0).cast("long").alias("lane")
    if not threshold:
        return df.select("*", default_salt)
    hot_slots = (
        slots.filter(F.col("event_count") > threshold)
        # Referencing every slot column lets Spark reuse the same shuffle exchange for the headers.
        .orderBy(F.desc("event_count"), *slots.columns)
        .limit(MAX_CROWDED_SLOTS)
        .select(*SLOT_KEY, F.col("event_count").alias("crowd_size"))
    )
    flagged = null_safe_join(df, F.broadcast(hot_slots), SLOT_KEY, "left")
    is_hot = F.col("crowd_size").isNotNull()
    num_salts = _salt_count("crowd_size", threshold)

    second_window = Window.partitionBy("user_id", "event_second", "lane").orderBy(
        *order, "copies"
    )
    deduped = (
        count_duplicates(flagged.filter(is_hot))
        .withColumn("lane", F.pmod(F.xxhash64(*df.columns), num_salts))
        .withColumn("leads", F.row_number().over(second_window) == 1)
    )
    salt = F.when(F.col("leads") & (F.col("copy_no") == 0), 0).otherwise(
        F.pmod(F.col("lane") + floor_div("copy_no", threshold), num_salts)
    )
    salted = expand_duplicates(deduped, chunk=threshold).select(
        *df.columns, salt.alias("lane")
    )
    return flagged.filter(~is_hot).select(*df.columns, default_salt).unionByName(salted)
