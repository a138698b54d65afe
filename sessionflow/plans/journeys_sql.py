"""DuckDB reference queries for the plans in `journeys`."""

from sessionflow.plans.inputs_sql import (
    KNOWN_USERS_TABLE,
    SHOP_SESSIONS,
    SHOP_TABLE,
    TOP_CATEGORY,
)

SESSION_FUNNEL = f"""
WITH viewed AS (
    SELECT *, min(event_time_kst) FILTER (event_type = 'view')
        OVER (PARTITION BY generated_session_id, top_category) AS viewed_at
    FROM (SELECT *, {TOP_CATEGORY} AS top_category FROM {SHOP_TABLE})),
carted AS (
    SELECT *, min(event_time_kst) FILTER (event_type = 'cart' AND event_time_kst >= viewed_at)
        OVER (PARTITION BY generated_session_id, top_category) AS carted_at
    FROM viewed WHERE viewed_at IS NOT NULL)
SELECT start_week AS week_start_kst, top_category,
    count(DISTINCT generated_session_id) AS view_sessions,
    count(DISTINCT generated_session_id) FILTER (carted_at IS NOT NULL) AS cart_sessions,
    count(DISTINCT generated_session_id)
        FILTER (event_type = 'purchase' AND event_time_kst >= carted_at) AS purchase_sessions
FROM carted GROUP BY 1, 2"""

TOP_SESSION_PATHS = f"""
WITH changes AS (
    SELECT generated_session_id, place, coalesce(nullif(event_type, ''), 'unknown') AS action
    FROM {SHOP_TABLE}
    QUALIFY action IS DISTINCT FROM
        lag(action) OVER (PARTITION BY generated_session_id ORDER BY place)),
paths AS (
    SELECT string_agg(action, '>' ORDER BY place) AS action_path
    FROM changes GROUP BY generated_session_id)
SELECT row_number() OVER (ORDER BY count(*) DESC, action_path)::INTEGER AS path_rank, action_path,
    count(*) AS session_count, count(*) / sum(count(*)) OVER () AS session_share
FROM paths GROUP BY action_path ORDER BY path_rank LIMIT 50"""

CATEGORY_TRANSITIONS = f"""
WITH routes AS (
    SELECT list({TOP_CATEGORY} ORDER BY place) AS route
    FROM {SHOP_TABLE} GROUP BY generated_session_id),
moves AS (
    SELECT unnest(['(start)'] || route) AS from_category, unnest(route || ['(end)']) AS to_category
    FROM routes)
SELECT from_category, to_category, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS transition_share
FROM moves GROUP BY 1, 2"""

LANDING_PRODUCT_REPORT = f"""
SELECT product_id, count(*) AS session_count, count(*) FILTER (event_count = 1) AS bounce_sessions,
    count(*) FILTER (purchase_count > 0) AS buying_sessions, sum(revenue) AS revenue
FROM {SHOP_TABLE} JOIN {SHOP_SESSIONS} USING (generated_session_id)
WHERE is_new_session = 1 GROUP BY 1"""

ABANDONED_CARTS = f"""
WITH stored AS {KNOWN_USERS_TABLE},
carts AS (
    SELECT user_id, session_start_time_kst, product_id, max(event_time_kst) AS last_cart_kst
    FROM stored WHERE event_type = 'cart' AND product_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, (
    SELECT min(event_time_kst) FROM stored
    WHERE user_id = carts.user_id AND product_id = carts.product_id AND event_type = 'purchase'
        AND date_diff('second', last_cart_kst, event_time_kst) BETWEEN 1 AND 604800
    ) AS recovered_kst
FROM carts
WHERE NOT EXISTS (
    SELECT 1 FROM stored
    WHERE user_id = carts.user_id AND product_id = carts.product_id
        AND session_start_time_kst = carts.session_start_time_kst
        AND event_type IN ('purchase', 'remove_from_cart') AND event_time_kst >= last_cart_kst)"""

PURCHASE_LEAD_UP = f"""
WITH stored AS {KNOWN_USERS_TABLE},
purchases AS (
    SELECT DISTINCT user_id, product_id, event_time_kst AS purchase_time_kst
    FROM stored WHERE event_type = 'purchase' AND product_id IS NOT NULL)
SELECT purchases.*, count(event_time_kst) AS view_count,
    count(DISTINCT session_seq) AS view_sessions,
    min(event_time_kst) AS first_view_kst, max(event_time_kst) AS last_view_kst
FROM purchases LEFT JOIN (SELECT * FROM stored WHERE event_type = 'view') views
    ON views.user_id = purchases.user_id AND views.product_id = purchases.product_id
    AND event_time_kst BETWEEN purchase_time_kst - INTERVAL 7 DAYS AND purchase_time_kst
GROUP BY ALL"""
