"""DuckDB reference queries for the plans in `products`."""

from sessionflow.plans.inputs_sql import (
    BUYERS,
    KNOWN_USERS_TABLE,
    PURCHASES,
    REVENUE,
    SHOP,
)

WAU_BY_CATEGORY = f"""
WITH split AS (
    SELECT *, coalesce(nullif(
        list_filter(string_split(lower(category_code), '.'), lambda level: level <> ''), []),
        ['unknown']) AS levels
    FROM {SHOP})
SELECT week_start_kst, array_to_string(levels[:depth], '.') AS category_path, depth,
    count(*) AS event_count, count(DISTINCT user_id) AS active_users, {BUYERS} AS buyers,
    {REVENUE} AS revenue
FROM (SELECT *, generate_subscripts(levels, 1)::INTEGER AS depth FROM split)
GROUP BY 1, 2, 3"""

WEEKLY_TOP_BRANDS = f"""
WITH brands AS (
    SELECT week_start_kst, lower(trim(brand, ' ')) AS brand,
        count(DISTINCT user_id) AS active_users, {REVENUE} AS revenue
    FROM {SHOP} WHERE trim(brand, ' ') <> '' GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start_kst ORDER BY active_users DESC, brand)::INTEGER AS brand_rank
    FROM brands)
SELECT now.week_start_kst, now.brand_rank, now.brand, now.active_users, now.revenue,
    was.brand_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked was ON was.brand = now.brand AND was.week_start_kst = now.week_start_kst - 7
WHERE now.brand_rank <= 10"""

VIEW_TRANSITIONS = f"""(
    SELECT generated_session_id, product_id,
        lead(product_id) OVER (PARTITION BY generated_session_id ORDER BY place) AS next_product_id
    FROM {KNOWN_USERS_TABLE} WHERE event_type = 'view' AND product_id IS NOT NULL
    QUALIFY product_id <> next_product_id)"""

VIEWED_NEXT_PRODUCTS = f"""
SELECT product_id, row_number() OVER (
        PARTITION BY product_id ORDER BY session_count DESC, next_product_id)::INTEGER AS next_rank,
    next_product_id, session_count
FROM (
    SELECT product_id, next_product_id, count(DISTINCT generated_session_id) AS session_count
    FROM {VIEW_TRANSITIONS} GROUP BY 1, 2)
QUALIFY next_rank <= 5"""

BOUGHT_TOGETHER = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT generated_session_id AS basket, product_id FROM {KNOWN_USERS_TABLE}
        WHERE event_type = 'purchase' AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS a_baskets, b.baskets AS b_baskets,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2"""

PRODUCT_PRICE_HISTORY = f"""
WITH seconds AS (
    SELECT product_id, event_time_kst, max(price) AS price, {PURCHASES} AS purchases
    FROM {SHOP} WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY 1, 2),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time_kst)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY event_time_kst) AS island
    FROM seconds)
SELECT product_id, min(event_time_kst) AS valid_from_kst,
    lead(valid_from_kst) OVER (PARTITION BY product_id ORDER BY valid_from_kst) AS valid_to_kst,
    price, sum(purchases)::BIGINT AS purchase_count
FROM islands GROUP BY product_id, price, island"""
