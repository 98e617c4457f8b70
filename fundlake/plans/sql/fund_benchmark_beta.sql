-- Reference result of fund_benchmark_beta over the raw tables, for tests.
WITH p AS (
    SELECT f.amfi_code, f.benchmark, n.nav_date, n.nav::DOUBLE AS v, i.close_value::DOUBLE AS c
    FROM clean_fund_master f JOIN clean_nav_history n USING (amfi_code)
    JOIN clean_benchmark_indices i ON i.index_name = f.benchmark AND i.index_date = n.nav_date AND i.close_value > 0
),
r AS (
    SELECT amfi_code, benchmark, v / lag(v) OVER w - 1 AS x, c / lag(c) OVER w - 1 AS y
    FROM p WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date)
)
SELECT amfi_code, benchmark, count(x) AS observations, covar_samp(x, y) / var_samp(y) AS beta,
    (avg(x) - covar_samp(x, y) / var_samp(y) * avg(y)) * 252 * 100 AS alpha_ann_pct, corr(x, y) AS correlation,
    stddev_samp(x - y) * sqrt(252) * 100 AS tracking_error_pct
FROM r WHERE x IS NOT NULL GROUP BY ALL HAVING count(x) >= 2
