"""DuckDB reference queries for the plans in `streams`, after all input has been processed."""

from sessionflow.plans.inputs_sql import (
    CSV_EVENTS,
    FEED,
    EVENT_COLUMNS,
    PURCHASES,
    session_summary_sql,
    sessionize_sql,
    timed,
    weekly_report,
)

_ON_TIME_EVENTS = (
    f"(SELECT * FROM {FEED} WHERE received_at <= event_time_utc + INTERVAL 600 SECONDS)"
)

STREAM_CSV_INGEST = (
    f"SELECT {EVENT_COLUMNS}, event_time_kst, event_date_kst FROM {timed(CSV_EVENTS)}"
)

STREAM_SESSIONS = f"""
SELECT user_id, session_start_time_kst, session_end_time_kst, event_count, revenue
FROM {session_summary_sql(sessionize_sql(_ON_TIME_EVENTS))}"""

STREAM_SLIDING_ACTIVE_USERS = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, event_time_kst) - to_minutes(earlier) AS window_start_kst,
    count(DISTINCT user_id) AS active_users, count(*) AS event_count, {PURCHASES} AS purchase_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {_ON_TIME_EVENTS}) GROUP BY 1"""

STREAM_CART_TIMEOUTS = f"""
WITH on_time AS {_ON_TIME_EVENTS}
SELECT message_id, user_id, product_id, event_time_kst AS cart_time_kst
FROM on_time cart
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM on_time
    WHERE event_type = 'purchase' AND user_id = cart.user_id AND product_id = cart.product_id
        AND date_diff('second', cart.event_time_kst, event_time_kst) BETWEEN 0 AND 1800)"""

STREAM_SESSION_TABLE = f"""
SELECT message_id, user_id, event_time_kst, generated_session_id, event_date_kst
FROM {sessionize_sql(FEED)}"""

STREAM_WAU = f"SELECT * FROM {weekly_report(sessionize_sql(FEED))}"

STREAM_DAYS_TO_RELOAD = f"""
SELECT event_date_kst, count(*) AS late_events, count(DISTINCT user_id) AS late_users,
    max(epoch_us(received_at) - epoch_us(event_time_utc)) // 1000000 AS max_delay_seconds
FROM {FEED} WHERE (received_at + INTERVAL 9 HOURS)::DATE > day_kst GROUP BY 1"""
