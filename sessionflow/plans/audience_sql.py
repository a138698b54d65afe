"""DuckDB reference queries for the plans in `audience`."""

from sessionflow.plans.inputs_sql import (
    BUYERS,
    KNOWN_USERS_TABLE,
    PURCHASES,
    REVENUE,
    SESSIONS_STARTED,
    SHOP,
    SHOP_CALENDAR,
    SHOP_TABLE,
)

ACTIVITY_BY_PERIOD = f"""
SELECT grain, date_trunc(grain, day_kst)::DATE AS period_start, count(*) AS event_count,
    count(DISTINCT user_id) AS active_users, {BUYERS} AS buyers,
    {SESSIONS_STARTED} AS sessions_started, {REVENUE} AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {SHOP_TABLE})
GROUP BY 1, 2"""

ROLLING_ACTIVE_USERS = f"""
SELECT day_kst, count(DISTINCT user_id) FILTER (active_day = day_kst) AS users_1d,
    count(DISTINCT user_id) FILTER (active_day > day_kst - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM {SHOP_CALENDAR}
LEFT JOIN (SELECT DISTINCT user_id, day_kst AS active_day FROM {SHOP})
    ON active_day BETWEEN day_kst - 27 AND day_kst
GROUP BY 1"""

_USER_WEEKS = f"""(
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, week_start_kst AS week FROM {SHOP} WHERE user_id IS NOT NULL))"""

WEEKLY_RETENTION_COHORTS = f"""
WITH active AS {_USER_WEEKS},
offsets AS (
    SELECT *,
        unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INTEGER
            AS week_offset
    FROM active)
SELECT cohort_week, week_offset, count(DISTINCT user_id) AS cohort_users,
    count(*) FILTER (week = cohort_week + 7 * week_offset) AS active_users,
    active_users / cohort_users AS retention
FROM offsets GROUP BY 1, 2"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH active AS {_USER_WEEKS},
weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week_start_kst
    FROM active),
states AS (
    SELECT week_start_kst, bool_or(week = week_start_kst) AS is_active,
        bool_or(week < week_start_kst) AS was_active,
        bool_or(cohort_week = week_start_kst) AS is_new
    FROM weeks LEFT JOIN active ON week BETWEEN week_start_kst - 7 AND week_start_kst
    GROUP BY week_start_kst, user_id)
SELECT week_start_kst, count(*) FILTER (is_active) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    active_users - new_users - retained_users AS returning_users,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM states GROUP BY 1"""

HOUR_OF_WEEK_TRAFFIC = f"""
SELECT weekday_no, hour_kst, count(event_time) AS event_count, {PURCHASES} AS purchase_count,
    count(DISTINCT user_id) AS active_users, coalesce({SESSIONS_STARTED}, 0) AS sessions_started
FROM (
    SELECT (n // 24 + 1)::INTEGER AS weekday_no, (n % 24)::INTEGER AS hour_kst
    FROM range(168) hours(n))
LEFT JOIN {SHOP_TABLE} ON weekday_no = isodow(day_kst) AND hour_kst = hour(event_time_kst)
GROUP BY 1, 2"""

USER_PROFILES = f"""
WITH stored AS {KNOWN_USERS_TABLE},
favourites AS (
    SELECT user_id, category_id AS top_category_id FROM stored WHERE category_id IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1)
SELECT user_id, min(event_time_kst) AS first_seen_kst, max(event_time_kst) AS last_seen_kst,
    ((SELECT max(day_kst) FROM stored) - max(day_kst))::INTEGER AS recency_days,
    count(DISTINCT day_kst) AS active_days, max(session_seq) AS session_count,
    coalesce(sum(gap_seconds) FILTER (is_new_session = 0), 0)::BIGINT AS session_seconds,
    {PURCHASES} AS purchase_count, {REVENUE} AS revenue, top_category_id
FROM stored LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_category_id"""

# Expected result of `sample_user_timelines` at a 100% sampling rate.
ALL_USER_TIMELINES = f"""
SELECT user_id, count(*) AS event_count, max(session_seq) AS session_count
FROM {KNOWN_USERS_TABLE} GROUP BY 1"""
