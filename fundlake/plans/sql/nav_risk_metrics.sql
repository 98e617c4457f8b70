-- Reference result of nav_risk_metrics over the raw tables, for tests.
WITH d AS (
    SELECT amfi_code,
        nav::DOUBLE / (lag(nav) OVER w)::DOUBLE - 1 AS r,
        nav::DOUBLE / (max(nav) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE - 1 AS dd
    FROM clean_nav_history
    WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date)
)
SELECT amfi_code, count(r) AS observations, stddev_samp(r) * sqrt(252) * 100 AS std_dev_ann_pct,
    min(dd) * 100 AS max_drawdown_pct
FROM d GROUP BY amfi_code
