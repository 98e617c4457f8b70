-- Reference result of annual_nav_returns over the raw tables, for tests.
WITH y AS (
    SELECT amfi_code, year(nav_date) AS nav_year, arg_min(nav, nav_date) AS s, arg_max(nav, nav_date) AS e
    FROM clean_nav_history GROUP BY amfi_code, year(nav_date)
)
SELECT y.amfi_code, f.scheme_name, f.fund_house, y.nav_year, round(y.s, 2) AS year_start_nav, round(y.e, 2) AS year_end_nav,
    sign((y.e - y.s) * 10000) * ((2 * abs(((y.e - y.s) * 10000)::HUGEINT) * 10000 + (y.s * 10000)::HUGEINT)
        // (2 * (y.s * 10000)::HUGEINT)) / 100 AS annual_return_pct
FROM y JOIN clean_fund_master f ON y.amfi_code = f.amfi_code
