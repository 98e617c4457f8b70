-- Reference result of fund_vs_benchmark_annual over the raw tables, for tests.
WITH f AS (
    SELECT amfi_code, year(nav_date) AS year, arg_min(nav, nav_date) AS s, arg_max(nav, nav_date) AS e
    FROM clean_nav_history GROUP BY 1, 2
), i AS (
    SELECT index_name, year(index_date) AS year, arg_min(close_value, index_date) AS s, arg_max(close_value, index_date) AS e
    FROM clean_benchmark_indices WHERE close_value > 0 GROUP BY 1, 2
)
SELECT f.amfi_code, m.benchmark, f.year, (f.e::DOUBLE / f.s::DOUBLE - 1) * 100 AS fund_return_pct,
    (i.e::DOUBLE / i.s::DOUBLE - 1) * 100 AS index_return_pct,
    (f.e::DOUBLE / f.s::DOUBLE - 1) * 100 - (i.e::DOUBLE / i.s::DOUBLE - 1) * 100 AS excess_return_pct
FROM f JOIN clean_fund_master m ON f.amfi_code = m.amfi_code
JOIN i ON i.index_name = m.benchmark AND i.year = f.year
