"""DuckDB reference queries for the plans in `audits`."""

from sessionflow.plans.inputs_sql import (
    CSV_FIELDS,
    MERGED_TABLE,
    EVENT_COLUMNS,
    PURCHASES,
    RELOAD,
    SHOP,
    SHOP_CALENDAR,
    SHOP_SESSIONS,
    SHOP_TABLE,
    parse_integer_sql,
    parse_double_sql,
    parse_time_sql,
    session_summary_sql,
)

_BAD_ID = " OR ".join(
    f"(fields[{n}] IS NOT NULL AND {parse_integer_sql(f'fields[{n}]')} IS NULL)"
    for n in (3, 4, 8)
)

QUARANTINE_MALFORMED_LINES = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN len(fields) < 9 THEN 'too_few_fields' WHEN len(fields) > 9 THEN 'too_many_fields'
        WHEN {parse_time_sql("fields[1]")} IS NULL THEN 'bad_time'
        WHEN {_BAD_ID} OR (fields[7] IS NOT NULL AND {parse_double_sql("fields[7]")} IS NULL)
        THEN 'bad_number' END AS reason
FROM {CSV_FIELDS} WHERE reason IS NOT NULL"""

_PARSED = (
    f"(SELECT *, {parse_time_sql('event_time')} AS event_time_utc FROM shop_events)"
)

NULL_KEY_AUDIT = f"""
SELECT count(*) AS row_count, count(*) - count(event_time) AS null_time_rows,
    count(event_time) - count(event_time_utc) AS invalid_time_rows,
    count(*) - count(user_id) AS null_user_rows,
    count(user_id) FILTER (event_time_utc IS NOT NULL) AS clean_rows
FROM {_PARSED}"""

LOCALIZE_EVENT_TIMES = f"""
SELECT user_id, event_time, event_time_utc, event_time_utc + INTERVAL 9 HOURS AS event_time_kst,
    strftime(event_time_kst, '%Y-%m-%d') AS event_date_kst,
    date_trunc('week', event_time_kst)::DATE AS week_start_kst
FROM {_PARSED}"""

DUPLICATE_EVENT_AUDIT = f"""
SELECT event_date_kst, sum(copies)::BIGINT AS row_count, sum(variants)::BIGINT AS distinct_rows,
    row_count - distinct_rows AS surplus_rows,
    coalesce(sum(purchases - variants) FILTER (purchases > 0), 0)::BIGINT AS surplus_purchases,
    count(*) FILTER (variants > 1) AS ambiguous_groups
FROM (
    SELECT event_date_kst, count(*) AS copies, count(DISTINCT ({EVENT_COLUMNS})) AS variants,
        {PURCHASES} AS purchases
    FROM {SHOP}
    GROUP BY event_date_kst, user_id, event_time, event_type, product_id, user_session)
GROUP BY 1"""

DAILY_VOLUME_ANOMALIES = f"""
WITH daily AS (
    SELECT day_kst, count(event_time) AS row_count
    FROM {SHOP_CALENDAR} LEFT JOIN {SHOP} USING (day_kst) GROUP BY 1),
compared AS (
    SELECT day_kst::VARCHAR AS event_date_kst, row_count,
        CASE WHEN count(*) OVER past = 7 THEN median(row_count) OVER past END::BIGINT
            AS baseline_rows
    FROM daily WINDOW past AS (ORDER BY day_kst ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *,
    CASE WHEN row_count = 0 THEN 'missing' WHEN baseline_rows IS NULL THEN 'unknown'
        WHEN row_count < baseline_rows / 2 THEN 'low' WHEN row_count > baseline_rows * 2 THEN 'high'
        ELSE 'ok' END AS status
FROM compared"""

TOUCHED_DAYS = f"SELECT DISTINCT event_date_kst FROM {RELOAD} ORDER BY 1"

RELOAD_ROW_DIFF = f"""
SELECT {EVENT_COLUMNS}, event_date_kst, count(*) FILTER (is_old) AS old_count,
    count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT *, true AS is_old FROM {SHOP} UNION ALL SELECT *, false FROM {RELOAD})
WHERE day_kst IN (SELECT day_kst FROM {SHOP} INTERSECT SELECT day_kst FROM {RELOAD})
GROUP BY ALL HAVING old_count <> new_count"""

LATE_EVENT_SESSION_CHANGES = f"""
SELECT was.generated_session_id AS old_session_id, now.generated_session_id AS new_session_id,
    was.event_count AS old_event_count, now.event_count AS new_event_count,
    CASE WHEN count(*) OVER (PARTITION BY now.generated_session_id) > 1 THEN 'merged'
        WHEN now.event_count > was.event_count THEN 'extended' ELSE 'renumbered' END AS change_kind
FROM {SHOP_SESSIONS} was JOIN {session_summary_sql(MERGED_TABLE)} now
    ON was.user_id IS NOT DISTINCT FROM now.user_id
    AND was.session_start_time_kst BETWEEN now.session_start_time_kst AND now.session_end_time_kst
QUALIFY old_session_id <> new_session_id OR old_event_count <> new_event_count"""

SPLIT_LOAD_LOSS_AUDIT = f"""
WITH judged AS (
    SELECT *, utc_month = max(utc_month) OVER (PARTITION BY day_kst) AS kept,
        count(DISTINCT utc_month) OVER (PARTITION BY generated_session_id) > 1 AS cut
    FROM (SELECT *, date_trunc('month', event_time_utc) AS utc_month FROM {SHOP_TABLE}))
SELECT event_date_kst, count(*) AS row_count, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS lost_rows,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (kept) AS lost_users,
    count(*) FILTER (cut AND is_new_session = 1) AS cut_sessions
FROM judged GROUP BY 1"""
