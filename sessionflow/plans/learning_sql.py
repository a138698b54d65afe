"""DuckDB reference queries for the plans in `learning` that have an exact expected result."""

LINKED_USER_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(user_session, '') AS token
    FROM shop_events WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS other FROM uses a JOIN uses b USING (token)),
reach AS (
    SELECT user_id, user_id AS reached FROM uses
    UNION SELECT user_id, other FROM reach JOIN links USING (reached))
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
