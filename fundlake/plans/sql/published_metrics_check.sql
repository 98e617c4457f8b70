-- Reference result of published_metrics_check over the raw tables, for tests.
WITH last AS (
    SELECT amfi_code, max(nav_date) AS d, max_by(nav, nav_date)::DOUBLE AS nav FROM clean_nav_history GROUP BY 1
),
past AS (
    SELECT l.amfi_code, h, (l.nav / (SELECT max_by(n.nav, n.nav_date) FROM clean_nav_history n WHERE n.amfi_code = l.amfi_code
        AND n.nav_date <= l.d - to_years(h))::DOUBLE) AS growth
    FROM last l, (VALUES (1), (3), (5)) y(h)
),
d AS (
    SELECT amfi_code, nav::DOUBLE / (lag(nav) OVER w)::DOUBLE - 1 AS r,
        nav::DOUBLE / (max(nav) OVER (w ROWS UNBOUNDED PRECEDING))::DOUBLE - 1 AS dd
    FROM clean_nav_history WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date)
),
computed AS (
    SELECT amfi_code, 'return_' || h || 'yr_pct' AS metric, (pow(growth, 1.0 / h) - 1) * 100 AS c FROM past
    UNION ALL SELECT amfi_code, 'std_dev_ann_pct', stddev_samp(r) * sqrt(252) * 100 FROM d GROUP BY 1
    UNION ALL SELECT amfi_code, 'max_drawdown_pct', min(dd) * 100 FROM d GROUP BY 1
),
published AS (
    SELECT amfi_code, unnest(['return_1yr_pct', 'return_3yr_pct', 'return_5yr_pct', 'std_dev_ann_pct', 'max_drawdown_pct']) AS metric,
        unnest([return_1yr_pct, return_3yr_pct, return_5yr_pct, std_dev_ann_pct, max_drawdown_pct]) AS p
    FROM clean_scheme_performance
)
SELECT amfi_code, metric, p AS published_pct, c AS computed_pct, p::DOUBLE - c AS difference_pct,
    CASE WHEN c IS NULL THEN 'unverifiable' WHEN abs(p::DOUBLE - c) <= 0.5 THEN 'match' ELSE 'mismatch' END AS verdict
FROM published LEFT JOIN computed USING (amfi_code, metric) WHERE p IS NOT NULL
