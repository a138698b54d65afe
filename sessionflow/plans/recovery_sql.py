"""DuckDB reference queries for the plans in `recovery`."""

from sessionflow.plans.inputs_sql import (
    RELOAD,
    RELOADED_TABLE,
    SESSION_COLUMNS,
    SHOP,
    SHOP_TABLE,
    daily_totals_sql,
)

ROLLBACK_FAILED_LOAD = f"""
SELECT event_date_kst,
    CASE WHEN row_count IS NULL THEN 'removed' WHEN touched THEN 'restored'
        ELSE 'untouched' END AS outcome,
    coalesce(row_count, 0) AS row_count, coalesce(session_count, 0) AS session_count,
    coalesce(price_sum, 0) AS price_sum
FROM {daily_totals_sql(SHOP_TABLE)}
FULL JOIN (SELECT DISTINCT event_date_kst, true AS touched FROM {RELOAD}) USING (event_date_kst)"""

RESTART_INTERRUPTED_LOAD = f"""
SELECT event_date_kst, row_count, session_count, coalesce(old_rows, 0) AS backup_rows
FROM {daily_totals_sql(RELOADED_TABLE)}
LEFT JOIN (
    SELECT event_date_kst, count(*) AS old_rows FROM {SHOP}
    WHERE day_kst IN (SELECT day_kst FROM {RELOAD}) GROUP BY 1) USING (event_date_kst)"""

REVERT_FINISHED_LOAD = f"SELECT {SESSION_COLUMNS} FROM {SHOP_TABLE}"
