"""DuckDB reference queries for the plans in `loads`."""

from sessionflow.plans.inputs_sql import (
    CSV_EVENTS,
    EVENT_COLUMNS,
    RELOAD,
    RELOADED_TABLE,
    SESSION_COLUMNS,
    SHOP,
    SHOP_TABLE,
    parse_time_sql,
    sessionize_sql,
    timed,
)

_EVENT_WITH_SESSION_COLUMNS = f"{EVENT_COLUMNS}, generated_session_id, event_date_kst"

READ_EVENT_CSV = f"SELECT * FROM {CSV_EVENTS}"

LOAD_SESSIONS_FROM_CSV = (
    f"SELECT {SESSION_COLUMNS} FROM {sessionize_sql(timed(CSV_EVENTS))}"
)

RELOAD_TOUCHED_DAYS = f"SELECT {_EVENT_WITH_SESSION_COLUMNS} FROM {RELOADED_TABLE}"

BACKUP_REPLACED_DAYS = f"""
SELECT {_EVENT_WITH_SESSION_COLUMNS} FROM {SHOP_TABLE} WHERE day_kst IN (SELECT day_kst FROM {RELOAD})"""

STAGED_LOAD_AUDIT = f"""
SELECT event_date_kst, staged_rows, coalesce(old_rows, 0) AS published_rows,
    CASE WHEN old_rows IS NULL THEN 'create' WHEN staged_rows < old_rows THEN 'shrink'
        ELSE 'replace' END AS effect
FROM (SELECT event_date_kst, count(*) AS staged_rows FROM {RELOAD} GROUP BY 1)
LEFT JOIN (SELECT event_date_kst, count(*) AS old_rows FROM {SHOP} GROUP BY 1)
    USING (event_date_kst)"""

READ_WEEK_FROM_TABLE = f"""
SELECT {_EVENT_WITH_SESSION_COLUMNS} FROM {SHOP_TABLE}
WHERE week_start_kst = (SELECT max(week_start_kst) - 7 FROM {SHOP})"""

REGISTER_SESSION_TABLE = f"""
SELECT 'event_date_kst=' || event_date_kst AS partition_name,
    min(event_time_kst) AS first_event_kst, max(event_time_kst) AS last_event_kst,
    count(*) AS row_count
FROM {SHOP} GROUP BY 1"""

PARTITION_CHECK = (
    f"SELECT event_date_kst, count(*) AS row_count FROM {SHOP} GROUP BY 1 ORDER BY 1"
)

RECOVER_NEW_PARTITIONS = f"""
SELECT event_date_kst,
    event_date_kst NOT IN (SELECT event_date_kst FROM {SHOP}) AS newly_added,
    count(*) AS row_count
FROM {RELOADED_TABLE} GROUP BY 1"""

VALIDATE_LOAD_REQUESTS = f"""
SELECT request_id, row_count, bad_time_rows, null_user_rows,
    CASE WHEN regexp_matches(trim(run_id), '[^A-Za-z0-9_-]') THEN 'bad_run_id'
        WHEN row_count = 0 THEN 'empty' WHEN bad_time_rows > 0 THEN 'bad_time'
        ELSE 'ok' END AS verdict
FROM (
    SELECT request_id, run_id, count(input_path) AS row_count,
        count(input_path) FILTER ({parse_time_sql("event_time")} IS NULL) AS bad_time_rows,
        count(input_path) FILTER (user_id IS NULL) AS null_user_rows
    FROM load_requests LEFT JOIN delivery_events ON list_contains(input_paths, input_path)
    GROUP BY 1, 2)"""

_ACCEPTED_ROWS = f"""(
    SELECT request_id, submitted_at, event_date_kst,
        coalesce(nullif(trim(run_id), ''), 'run_' || epoch_ms(submitted_at)) AS run_id,
        coalesce(event_time_utc - lag(event_time_utc) OVER (
            PARTITION BY request_id, user_id ORDER BY event_time_utc) >= INTERVAL 300 SECONDS,
            true) AS starts_session
    FROM load_requests JOIN {timed("delivery_events")} ON list_contains(input_paths, input_path)
    WHERE request_id IN (SELECT request_id FROM ({VALIDATE_LOAD_REQUESTS}) WHERE verdict = 'ok'))"""

REPLAY_LOAD_REQUESTS = f"""
SELECT event_date_kst, request_id, run_id, count(*) AS row_count,
    count(*) FILTER (starts_session) AS sessions_started
FROM {_ACCEPTED_ROWS} GROUP BY event_date_kst, request_id, run_id, submitted_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_date_kst ORDER BY submitted_at DESC, request_id DESC)"""

# Covers only the `load_run_log` columns that are independent of output path and execution time.
LOGGED_RUN_DAYS = f"""
SELECT run_id, request_id,
    string_agg(DISTINCT event_date_kst, ',' ORDER BY event_date_kst) AS partitions
FROM {_ACCEPTED_ROWS} GROUP BY run_id, request_id, submitted_at
QUALIFY 1 = row_number() OVER (PARTITION BY run_id ORDER BY submitted_at DESC, request_id DESC)"""

PUBLISH_HIVE_TABLE = f"""
SELECT user_id, event_time_utc, event_time_kst, prev_event_time_kst, session_start_time_kst,
    generated_session_id, event_date_kst
FROM {SHOP_TABLE}"""
