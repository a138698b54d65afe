"""Shared DuckDB SQL fragments for the `_sql` modules.

The SQL is deliberately naive, with one window per user and range joins where they are clearest,
so that it stays independent of the Spark implementations it validates.
"""

EVENT_COLUMNS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, "
    "user_session"
)
SESSION_COLUMNS = f"""{EVENT_COLUMNS}, event_time_utc, event_time_kst, prev_event_time_kst, gap_seconds,
    is_new_session, session_seq, session_start_time_kst, generated_session_id, event_date_kst"""
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
BUYERS = "count(DISTINCT user_id) FILTER (event_type = 'purchase')"
REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price)), 0)"
SESSIONS_STARTED = "sum(is_new_session)::BIGINT"
TOP_CATEGORY = (
    "coalesce(nullif(lower(split_part(category_code, '.', 1)), ''), 'unknown')"
)


def parse_time_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match(
        {field}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?')
        THEN try_strptime(left({field}, 19), '%Y-%m-%d %H:%M:%S') END"""


def timed(source: str) -> str:
    """Build a subquery of rows with a valid timestamp, adding UTC and local time, day and week."""
    return f"""(
        SELECT *,
            event_time_utc + INTERVAL 9 HOURS AS event_time_kst,
            event_time_kst::DATE AS day_kst,
            day_kst::VARCHAR AS event_date_kst,
            date_trunc('week', day_kst)::DATE AS week_start_kst
        FROM (SELECT *, {parse_time_sql("event_time")} AS event_time_utc FROM {source})
        WHERE event_time_utc IS NOT NULL)"""


def sessionize_sql(events: str, gap_seconds: int = 300) -> str:
    """Build a subquery that adds session columns and session start week to timestamped `events`."""
    return f"""(
        WITH lagged AS (
            SELECT *, lag(event_time_kst) OVER timeline AS prev_event_time_kst,
                row_number() OVER timeline AS place
            FROM {events}
            WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time_kst, event_time,
                event_type NULLS FIRST, product_id NULLS FIRST, user_session NULLS FIRST,
                category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST,
                price NULLS FIRST)),
        flagged AS (
            SELECT *, date_diff('second', prev_event_time_kst, event_time_kst) AS gap_seconds,
                coalesce(gap_seconds >= {gap_seconds}, true)::INTEGER AS is_new_session
            FROM lagged),
        numbered AS (
            SELECT *,
                sum(is_new_session) OVER (PARTITION BY user_id ORDER BY place)::BIGINT
                    AS session_seq
            FROM flagged),
        started AS (
            SELECT *,
                min(event_time_kst) OVER (PARTITION BY user_id, session_seq)
                    AS session_start_time_kst
            FROM numbered)
        SELECT *,
            concat_ws('_', user_id, strftime(session_start_time_kst, '%Y%m%d%H%M%S'),
                lpad(session_seq::VARCHAR, 6, '0')) AS generated_session_id,
            date_trunc('week', session_start_time_kst)::DATE AS start_week
        FROM started)"""


def session_summary_sql(sessionized: str) -> str:
    """Build a subquery that aggregates `sessionized` events to one row per session."""
    return f"""(
        SELECT generated_session_id, user_id, session_start_time_kst, start_week,
            max(event_time_kst) AS session_end_time_kst,
            date_diff('second', session_start_time_kst, max(event_time_kst)) AS duration_seconds,
            count(*) AS event_count, count(DISTINCT product_id) AS product_count,
            {PURCHASES} AS purchase_count, {REVENUE} AS revenue
        FROM {sessionized} GROUP BY 1, 2, 3, 4)"""


def weekly_report(sessionized: str) -> str:
    return f"""(
        WITH stored AS {sessionized}
        SELECT week_start_kst, coalesce(users, 0) AS wau_by_user_id,
            coalesce(sessions, 0) AS wau_by_generated_session_id
        FROM (SELECT week_start_kst, count(DISTINCT user_id) AS users FROM stored GROUP BY 1)
        FULL JOIN (
            SELECT start_week AS week_start_kst, count(DISTINCT generated_session_id) AS sessions
            FROM stored GROUP BY 1) USING (week_start_kst))"""


def daily_totals_sql(sessionized: str) -> str:
    return f"""(
        SELECT event_date_kst, count(*) AS row_count,
            count(DISTINCT generated_session_id) AS session_count,
            coalesce(sum(price) FILTER (isfinite(price)), 0) AS price_sum
        FROM {sessionized} GROUP BY 1)"""


def parse_integer_sql(field: str) -> str:
    return rf"CASE WHEN regexp_full_match({field}, '[+-]?\d+') THEN try_cast({field} AS BIGINT) END"


def parse_double_sql(field: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS DOUBLE) END"


CSV_FIELDS = r"""(
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS fields
    FROM event_csv_lines WHERE line_no > 1 AND trim(line_text) <> '')"""

CSV_EVENTS = f"""(
    SELECT file_name, fields[1] AS event_time, fields[2] AS event_type,
        {parse_integer_sql("fields[3]")} AS product_id, {parse_integer_sql("fields[4]")} AS category_id,
        fields[5] AS category_code, fields[6] AS brand, {parse_double_sql("fields[7]")} AS price,
        {parse_integer_sql("fields[8]")} AS user_id, fields[9] AS user_session
    FROM {CSV_FIELDS})"""

SHOP = timed("shop_events")
RELOAD = timed("reload_events")
FEED = timed("(SELECT DISTINCT * FROM feed_events)")
SHOP_TABLE = sessionize_sql(SHOP)
SHOP_SESSIONS = session_summary_sql(SHOP_TABLE)
KNOWN_USERS_TABLE = f"(SELECT * FROM {SHOP_TABLE} WHERE user_id IS NOT NULL)"

RELOADED_TABLE = f"""(
    SELECT * FROM {SHOP_TABLE} WHERE day_kst NOT IN (SELECT day_kst FROM {RELOAD})
    UNION ALL SELECT * FROM {sessionize_sql(RELOAD)})"""

MERGED_TABLE = sessionize_sql(
    f"(SELECT *, true AS is_old FROM {SHOP} UNION ALL BY NAME SELECT * FROM {FEED})"
)

SHOP_CALENDAR = f"""(
    SELECT unnest(generate_series(min(day_kst), max(day_kst), INTERVAL 1 DAY))::DATE AS day_kst
    FROM {SHOP})"""
