"""DuckDB SQL equivalents of the plans in `weekly`."""

from sessionflow.plans.inputs_sql import (
    CSV_EVENTS,
    SESSIONS_STARTED,
    SHOP,
    SHOP_SESSIONS,
    SHOP_TABLE,
    sessionize_sql,
    timed,
    weekly_report,
)

WEEKLY_ACTIVITY = f"SELECT * FROM {weekly_report(SHOP_TABLE)} ORDER BY 1"

WAU_BY_USER = f"""
SELECT week_start_kst, count(DISTINCT user_id) AS wau_by_user_id
FROM {SHOP} GROUP BY 1 ORDER BY 1"""

STORED_SESSION_STARTS = (
    f"SELECT generated_session_id, session_start_time_kst FROM {SHOP_SESSIONS}"
)

WAU_BY_SESSION = f"""
SELECT start_week AS week_start_kst, count(*) AS wau_by_generated_session_id
FROM {SHOP_SESSIONS} GROUP BY 1 ORDER BY 1"""

CSV_TO_WEEKLY_REPORT = (
    f"SELECT * FROM {weekly_report(sessionize_sql(timed(CSV_EVENTS)))} ORDER BY 1"
)

WEEKLY_ACTIVITY_OTHER_LOG = """
WITH local AS (
    SELECT user_id, date_trunc('second', ts) + INTERVAL 9 HOURS AS moment
    FROM events WHERE ts IS NOT NULL),
paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS pause FROM local)
SELECT date_trunc('week', moment)::DATE AS week_start_kst,
    count(DISTINCT user_id) AS wau_by_user_id,
    count(*) FILTER (pause IS NULL OR pause >= INTERVAL 300 SECONDS) AS wau_by_generated_session_id
FROM paused GROUP BY 1 ORDER BY 1"""

WAU_BY_TIME_ZONE = f"""
SELECT zone_name,
    date_trunc('week', timezone(zone_name, timezone('UTC', event_time_utc)))::DATE AS week_start,
    count(DISTINCT user_id) AS active_users, {SESSIONS_STARTED} AS sessions_started
FROM (SELECT *, unnest(['Asia/Seoul', 'UTC', 'America/New_York']) AS zone_name FROM {SHOP_TABLE})
GROUP BY 1, 2"""

USER_WEEK_ACTIVITY = f"""
SELECT week_start_kst, user_id, count(*) AS event_count, count(DISTINCT day_kst) AS active_days
FROM {SHOP} GROUP BY 1, 2"""
