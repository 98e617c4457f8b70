-- Reference result of nav_quality_audit over the raw tables, for tests.
WITH f AS (
    SELECT 'date' AS "column", 'DROP_INVALID_DATE' AS action, count(*) FILTER (WHERE nav_date IS NULL) AS n FROM nav_p
    UNION ALL SELECT 'nav', 'DROP_INVALID_NAV', count(*) FILTER (WHERE nav_date IS NOT NULL
        AND NOT coalesce(nav > 0, false)) FROM nav_p
    UNION ALL SELECT 'amfi_code+date', 'DROP_DUPLICATE',
        (SELECT count(*) FROM nav_p WHERE nav_date IS NOT NULL AND nav > 0) - (SELECT count(*) FROM clean_nav_history)
    UNION ALL SELECT 'date', 'FUTURE_DATE_WARNING', count(*) FILTER (WHERE nav_date > DATE '2025-12-31')
        FROM clean_nav_history
)
SELECT 'nav_history' AS dataset, "column", action, n AS rows_affected FROM f WHERE n > 0
UNION ALL SELECT 'nav_history', '*', 'SUMMARY', (SELECT count(*) FROM nav_history) - (SELECT count(*) FROM clean_nav_history)
