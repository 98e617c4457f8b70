-- Reference result of return_box_stats over the raw tables, for tests.
WITH v AS (
    SELECT category, return_3yr_pct::DOUBLE AS r FROM clean_scheme_performance
    WHERE return_3yr_pct IS NOT NULL AND category IS NOT NULL
), q AS (
    SELECT category, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
    FROM v GROUP BY category
)
SELECT q.category, q.q1, q.median, q.q3,
    min(v.r) FILTER (WHERE v.r >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(v.r) FILTER (WHERE v.r <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
    count(*) FILTER (WHERE v.r < q.q1 - 1.5 * (q.q3 - q.q1) OR v.r > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.category = q.category
GROUP BY q.category, q.q1, q.median, q.q3
