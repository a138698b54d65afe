"""DuckDB reference queries for the plans in `sessions`."""

from sessionflow.plans.inputs_sql import (
    KNOWN_USERS_TABLE,
    EVENT_COLUMNS,
    SHOP,
    SHOP_SESSIONS,
    SHOP_TABLE,
    session_summary_sql,
    sessionize_sql,
)

SESSIONIZE_EVENTS = f"""
SELECT {EVENT_COLUMNS}, event_time_kst, prev_event_time_kst, gap_seconds, is_new_session, session_seq,
    session_start_time_kst, generated_session_id
FROM {SHOP_TABLE}"""

FIRST_EVENTS_PREVIEW = f"""
SELECT user_id, event_time_kst, event_date_kst, generated_session_id
FROM {SHOP_TABLE} ORDER BY user_id NULLS FIRST, place LIMIT 20"""

SESSION_TRACE = f"""
SELECT user_id, event_time_kst, prev_event_time_kst, gap_seconds, is_new_session, session_seq,
    generated_session_id
FROM {SHOP_TABLE} ORDER BY user_id NULLS FIRST, place LIMIT 50"""

SESSION_SUMMARY = f"SELECT * EXCLUDE (start_week) FROM {SHOP_SESSIONS}"

WEEKLY_SESSION_ENGAGEMENT = f"""
SELECT start_week AS week_start_kst, count(*) AS session_count,
    avg((event_count = 1)::INTEGER) AS bounce_rate,
    avg((purchase_count > 0)::INTEGER) AS conversion_rate, avg(event_count) AS mean_events,
    list_sort(list(duration_seconds))[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list_sort(list(duration_seconds))[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM {SHOP_SESSIONS} GROUP BY 1"""

AUTOMATED_SESSIONS = f"""
SELECT user_id, session_start_time_kst, count(*) AS event_count,
    date_diff('second', session_start_time_kst, max(event_time_kst)) / (count(*) - 1)
        AS mean_gap_seconds,
    max(minute_events) AS peak_minute_events
FROM (
    SELECT *, count(*) OVER (PARTITION BY generated_session_id ORDER BY event_time_kst
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS minute_events
    FROM {KNOWN_USERS_TABLE})
GROUP BY 1, 2 HAVING event_count >= 50 AND mean_gap_seconds < 15"""

SESSION_GAP_SENSITIVITY = " UNION ALL ".join(
    f"""
    SELECT {limit} AS gap_limit, start_week AS week_start_kst, count(*) AS session_count,
        avg(event_count) AS mean_events, avg(duration_seconds) AS mean_duration_seconds
    FROM {session_summary_sql(sessionize_sql(SHOP, limit))} GROUP BY start_week"""
    for limit in (60, 300, 900, 1800, 3600)
)

BOUNDARY_CROSSING_SESSIONS = f"""
SELECT grain, date_trunc(grain, day_kst)::DATE AS period_start,
    count(DISTINCT generated_session_id) AS active_sessions,
    count(DISTINCT generated_session_id) FILTER (NOT came_in) AS started_sessions,
    count(DISTINCT generated_session_id) FILTER (came_in) AS carried_in,
    count(DISTINCT generated_session_id) FILTER (goes_on) AS carried_out,
    count(*) FILTER (came_in) AS carried_in_events
FROM (
    SELECT *, session_start_time_kst < date_trunc(grain, day_kst) AS came_in,
        date_trunc(grain, max(day_kst) OVER (PARTITION BY generated_session_id)) > day_kst
            AS goes_on
    FROM (SELECT *, unnest(['day', 'week']) AS grain FROM {SHOP_TABLE}))
GROUP BY 1, 2"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH load AS (
    SELECT moment, count(*) AS sessions
    FROM (
        SELECT unnest(generate_series(
            session_start_time_kst, session_end_time_kst, INTERVAL 1 SECOND)) AS moment
        FROM {SHOP_SESSIONS})
    GROUP BY 1)
SELECT moment::DATE AS day_kst, max(sessions) AS peak_sessions,
    first(moment ORDER BY sessions DESC, moment) AS peak_time_kst,
    sum(sessions)::BIGINT AS open_seconds
FROM load GROUP BY 1"""

SOURCE_SESSION_AGREEMENT = f"""
WITH uses AS (
    SELECT *, count(DISTINCT generated_session_id) OVER (PARTITION BY token) AS token_sessions
    FROM (SELECT *, nullif(user_session, '') AS token FROM {SHOP_TABLE})),
judged AS (
    SELECT start_week, count(*) AS events,
        CASE WHEN count(token) = 0 THEN 'no_token'
            WHEN count(DISTINCT token) > 1 THEN 'several_tokens'
            WHEN max(token_sessions) FILTER (token IS NOT NULL) > 1 THEN 'shared_token'
            ELSE 'one_to_one' END AS agreement
    FROM uses GROUP BY generated_session_id, start_week)
SELECT start_week AS week_start_kst, agreement, count(*) AS session_count,
    sum(events)::BIGINT AS event_count
FROM judged GROUP BY 1, 2"""
