"""Incremental loads that produce the same table as a single full load.

A plain load sees only its own batch: it splits sessions at the batch boundary, restarts session
numbering and overwrites partially covered days. These jobs continue from the stored rows instead.
Each first rolls back any unfinished attempt with its run id, since it must build on the original
partitions.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.times import (
    DAY_SECONDS,
    day_key,
    local_time,
    to_timestamp_ntz,
    to_epoch_seconds,
)
from sessionflow.operators.joins import null_safe_join
from sessionflow.operators.sessionize import default_tie_breakers, sessionize
from sessionflow.operators.slots import (
    SLOT_KEY,
    aggregate_activity_slots,
    number_sessions,
    slot_local_date,
)
from sessionflow.operators.timing import with_event_second
from sessionflow.rule import SessionRule
from sessionflow.runtime import Scratch
from sessionflow.schema import DAY, EVENT_COLUMNS, STORED_SCHEMA
from sessionflow.table.backup import roll_back
from sessionflow.table.errors import OutOfOrderError
from sessionflow.table.history import read_history_before, get_latest_user_events
from sessionflow.table.load import prepare_export_events, stage_events, stage_from_slots
from sessionflow.table.publish import PublishAttempt
from sessionflow.table.quarantine import record_empty_quarantine, quarantine_rows
from sessionflow.table.runs import RunRecord, resolve_run_id
from sessionflow.table.session_table import SessionTable

# Stored columns that depend on other events. All others derive from these and the row itself.
_SESSION_LINK_COLUMNS = ("prev_event_time_kst", "session_seq", "session_start_time_kst")


def append_month(
    table: SessionTable, raw_events: DataFrame, month: date, run_id: str | None = None
) -> RunRecord:
    """Append the export for one UTC calendar month to the previously loaded months.

    Open sessions and session numbering carry over, and the local day shared with the previous
    month keeps its earlier hours. Rows without a valid event time in the month are quarantined.
    Reloading the latest month is idempotent; loading an earlier one raises `OutOfOrderError`.
    """
    run_id = resolve_run_id(run_id)
    roll_back(table, run_id)
    start = calendar.timegm(month.replace(day=1).timetuple())
    end = start + calendar.monthrange(month.year, month.month)[1] * DAY_SECONDS
    boundary_day_cols = (
        day_key(F.lit(boundary), table.rule.zone) for boundary in (start, end)
    )
    first_day, last_day = (
        table.spark.range(1, numPartitions=1).select(*boundary_day_cols).first()
    )

    event_second = F.col("event_second")
    later_events = table.events(day for day in table.partitions() if day >= last_day)
    if not later_events.filter(event_second >= end).isEmpty():
        raise OutOfOrderError(f"the table already has events after {month:%Y-%m}")

    second_in_month = F.when(event_second.between(start, end - 1), event_second)
    overlap_events = _select_stored_events(table.read_stored([first_day])).filter(
        event_second < start
    )
    events = overlap_events.unionByName(
        prepare_export_events(raw_events).withColumn("event_second", second_in_month),
        allowMissingColumns=True,
    )
    carry = get_carryover_state(read_history_before(table, first_day))
    with PublishAttempt(table, run_id) as publication:
        stage_events(publication, events, carry=carry)
        return publication.commit()


def merge_messages(
    table: SessionTable, messages: DataFrame, run_id: str | None = None
) -> RunRecord | None:
    """Merge feed messages, including late arrivals, deduplicating by `message_id`.

    Only users with new messages are re-sessionized, each from their earliest new event onward.
    Only partitions in which a stored row changes are rewritten; elsewhere new rows are appended as
    a new file. Returns None if there are no new messages to publish.
    """
    run_id = resolve_run_id(run_id)
    roll_back(table, run_id)
    has_valid_time = F.col("event_second").isNotNull()
    with Scratch(table.spark, "merge") as scratch:
        incoming, metrics = scratch.save_measured(
            with_event_second(messages.select("message_id", *EVENT_COLUMNS).distinct()),
            days=F.collect_set(day_key("event_second", table.rule.zone)),
            untimed=F.count_if(~has_valid_time),
        )
        invalid_rows = (
            incoming.filter(~has_valid_time).drop("event_second")
            if metrics.get("untimed")
            else None
        )
        with PublishAttempt(table, run_id) as publication:
            if days := metrics.get("days"):
                new_messages = _filter_new_messages(
                    table, scratch, incoming.filter(has_valid_time), days
                )
                user_cutoffs = scratch.save(_earliest_time_per_user(new_messages))
                _stage_changes(publication, scratch, user_cutoffs, days, new_messages)
            if publication.days:
                if invalid_rows is not None:
                    publication.set_aside(invalid_rows)
                return publication.commit()
        if invalid_rows is None:
            record_empty_quarantine(table, run_id)
        else:
            quarantine_rows(table, invalid_rows, run_id)
        return None


def repair_sessions(
    table: SessionTable, from_day: str | None = None, run_id: str | None = None
) -> RunRecord | None:
    """Merge and renumber sessions split across loads, from `from_day` onward or in the whole table.

    A column-pruned scan finds the days whose stored sessions are inconsistent with their events.
    Only those days are read in full, and their rows are shuffled and written once. Returns None if
    nothing needs repair.
    """
    run_id = resolve_run_id(run_id)
    roll_back(table, run_id)
    days = [day for day in table.partitions() if from_day is None or day >= from_day]
    if not days:
        return None
    with Scratch(table.spark, "repair") as scratch, PublishAttempt(
        table, run_id
    ) as publication:
        carry = scratch.save(get_carryover_state(read_history_before(table, days[0])))
        slots, metrics = scratch.save_measured(
            _flag_stale_slots(table.read(days), table.rule, carry),
            stale=F.collect_set(
                F.when(F.col("stale"), slot_local_date(table.rule).cast("string"))
            ),
        )
        if not metrics.get("stale"):
            return None
        stage_from_slots(
            publication,
            _select_stored_events(table.read_stored(metrics["stale"])),
            slots.drop("stale"),
            carry=carry,
            tie_breakers=[*default_tie_breakers(EVENT_COLUMNS), "message_id"],
            skipped_days=set(days).difference(metrics["stale"]),
        )
        return publication.commit()


def get_carryover_state(stored_rows: DataFrame) -> DataFrame:
    """Return each user's session state as of their latest event in `stored_rows`."""
    return get_latest_user_events(stored_rows).withColumn(
        "last_second", to_epoch_seconds("event_time_utc")
    )


def _flag_stale_slots(
    stored_rows: DataFrame, rule: SessionRule, carry: DataFrame
) -> DataFrame:
    """Aggregate stored rows into activity slots, flagging inconsistent session links as `stale`.

    In a valid slot, all rows reference the slot's session and form one chain: exactly one row links
    to the user's last event before the slot, and the gaps of the others sum to the time between
    the slot's first and last events.
    """
    event_second = F.col("event_second")
    gap = F.col("gap_seconds")
    is_first_in_slot = gap.isNull() | (
        gap > F.pmod(event_second, F.lit(rule.slot_seconds))
    )
    # An offset from the slot keeps the session start a small number, which is cheaper to shuffle.
    start_offset = (
        to_epoch_seconds("session_start_time_kst") - F.col("slot") * rule.slot_seconds
    )
    session_seq = F.col("session_seq")
    prev_time_matches_gap = F.col("prev_event_time_kst").eqNullSafe(
        local_time(event_second - gap, rule.zone)
    )
    first_second = F.col("first_second")
    last_second = F.col("last_second")
    # Each check is (aggregate function, input expression, expected result).
    checks = {
        "complete": (
            F.min,
            prev_time_matches_gap & start_offset.isNotNull() & session_seq.isNotNull(),
            F.lit(True),
        ),
        "entries": (F.sum, is_first_in_slot.cast("long"), F.lit(1)),
        "pause": (
            F.min,
            F.when(is_first_in_slot, gap),
            first_second - F.col("prev_second"),
        ),
        "extent": (
            F.sum,
            F.when(is_first_in_slot, 0).otherwise(gap),
            last_second - first_second,
        ),
        "lowest_number": (F.min, session_seq, session_seq),
        "highest_number": (F.max, session_seq, session_seq),
        "earliest_start": (F.min, start_offset, start_offset),
        "latest_start": (F.max, start_offset, start_offset),
    }
    events = stored_rows.withColumn("event_second", to_epoch_seconds("event_time_utc"))
    slots = aggregate_activity_slots(
        events, rule, **{name: check[:2] for name, check in checks.items()}
    )
    is_stale = F.greatest(
        *(~F.col(name).eqNullSafe(expected) for name, (*_, expected) in checks.items())
    )
    return number_sessions(slots, rule, carry).select(
        *SLOT_KEY, "first_second", "last_second", "event_count", is_stale.alias("stale")
    )


def _select_stored_events(stored_rows: DataFrame, *extra_columns: str) -> DataFrame:
    event_second = to_epoch_seconds("event_time_utc").alias("event_second")
    return stored_rows.select(
        "message_id", *EVENT_COLUMNS, event_second, *extra_columns
    )


def _earliest_time_per_user(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        to_timestamp_ntz(F.min("event_second")).alias("since")
    )


def _filter_new_messages(
    table: SessionTable, scratch: Scratch, messages: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Return the messages not already stored in the partitions for `days`."""
    if set(days).isdisjoint(table.partitions()):
        return messages
    existing_ids = table.read_stored(days).select("message_id").dropna()
    return scratch.save(messages.join(existing_ids, "message_id", "left_anti"))


def _stage_changes(
    publication: PublishAttempt,
    scratch: Scratch,
    user_cutoffs: DataFrame,
    boundary_days: Sequence[str],
    new_messages: DataFrame,
) -> None:
    """Re-sessionize each user in `user_cutoffs` from their `since` time and stage the changes.

    Days before all `boundary_days` are unaffected; in days after them, every row of these users is
    recomputed. `user_cutoffs` is materialized, so Spark knows whether it is small enough to
    broadcast, and can otherwise split a skewed user's side of the join.
    """
    table = publication.table
    stored_days = table.partitions()
    first_day = min(boundary_days)
    last_day = max(boundary_days)
    needs_recompute = F.col("event_time_utc") >= F.col("since")

    prior_history = read_history_before(table, first_day)
    boundary_rows = table.read(
        day for day in stored_days if first_day <= day <= last_day
    )
    history = prior_history.union(boundary_rows.select(prior_history.columns))
    carry = get_carryover_state(
        null_safe_join(
            history, user_cutoffs, ["user_id"], "left_semi", ~needs_recompute
        )
    )
    affected_rows = table.read_stored(day for day in stored_days if day >= first_day)
    affected_rows = null_safe_join(
        affected_rows, user_cutoffs, ["user_id"], "left_semi", needs_recompute
    )
    events = _select_stored_events(
        affected_rows.withColumn("stored_links", F.struct(*_SESSION_LINK_COLUMNS)),
        "stored_links",
    )
    events = events.unionByName(new_messages, allowMissingColumns=True)

    # Keep duplicates in their stored order; otherwise swapping two would count as a change.
    tie_breakers = [*default_tie_breakers(EVENT_COLUMNS), "stored_links", "message_id"]
    is_changed = ~F.struct(*_SESSION_LINK_COLUMNS).eqNullSafe(F.col("stored_links"))
    was_stored = F.col("stored_links").isNotNull()
    recomputed_rows, metrics = scratch.save_measured(
        sessionize(events, table.rule, tie_breakers=tie_breakers, carry=carry).select(
            *STORED_SCHEMA.names,
            is_changed.alias("changed"),
            was_stored.alias("was_stored"),
        ),
        touched=F.collect_set(F.when(F.col("changed"), F.col(DAY))),
        corrected=F.collect_set(
            F.when(F.col("changed") & F.col("was_stored"), F.col(DAY))
        ),
    )
    if not metrics.get("touched"):
        return
    corrected_day_rows = table.read_stored(metrics["corrected"])
    unaffected_rows = null_safe_join(
        corrected_day_rows, user_cutoffs, ["user_id"], "left_anti", needs_recompute
    )
    upsert_rows = recomputed_rows.filter(
        F.col("changed") | F.col(DAY).isin(metrics["corrected"])
    )
    append_only_days = set(metrics["touched"]).difference(metrics["corrected"])
    publication.stage(
        unaffected_rows.unionByName(upsert_rows.select(STORED_SCHEMA.names)),
        append_only_days,
    )
