"""DuckDB reference queries for the plans in `upkeep`."""

from sessionflow.plans.inputs_sql import (
    MERGED_TABLE,
    EVENT_COLUMNS,
    RELOADED_TABLE,
    SESSION_COLUMNS,
    SHOP_TABLE,
    daily_totals_sql,
    sessionize_sql,
    timed,
    weekly_report,
)

_RESESSIONIZED_TABLE = sessionize_sql(
    timed(
        f"""(SELECT {EVENT_COLUMNS}, session_start_time_kst AS stored_start, session_seq AS stored_seq
        FROM {RELOADED_TABLE})"""
    )
)

MERGE_LATE_EVENTS = (
    f"SELECT {EVENT_COLUMNS}, generated_session_id, event_date_kst FROM {MERGED_TABLE}"
)

APPEND_MONTHS_WITH_CARRYOVER = f"""
SELECT generated_session_id, event_date_kst, count(*) AS event_count,
    arg_min_null(gap_seconds, place) AS first_gap_seconds
FROM {SHOP_TABLE} GROUP BY 1, 2"""

STORED_SESSION_AUDIT = f"""
SELECT event_date_kst, count(*) AS row_count,
    count(*) FILTER (stored_start <> session_start_time_kst) AS wrong_start_rows,
    count(*) FILTER (stored_seq <> session_seq) AS wrong_seq_rows
FROM {_RESESSIONIZED_TABLE} GROUP BY 1"""

REPAIR_STORED_SESSIONS = f"SELECT {SESSION_COLUMNS} FROM {_RESESSIONIZED_TABLE}"

REFRESH_WEEKLY_REPORT = f"""
SELECT later.*,
    CASE WHEN earlier.week_start_kst IS NULL THEN 'inserted' WHEN earlier <> later THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM {weekly_report(RELOADED_TABLE)} later
LEFT JOIN {weekly_report(SHOP_TABLE)} earlier ON earlier.week_start_kst = later.week_start_kst"""

# Covers only the `compact_day_partitions` columns that are independent of file layout.
COMPACTED_DAY_TOTALS = f"SELECT * FROM {daily_totals_sql(SHOP_TABLE)}"
