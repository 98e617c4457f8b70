-- Reference result of trailing_returns_from_nav over the raw tables, for tests.
WITH l AS (
    SELECT amfi_code, max(nav_date) AS as_of, arg_max(nav, nav_date) AS last_nav FROM clean_nav_history GROUP BY amfi_code
), b AS (
    SELECT l.amfi_code, l.as_of, l.last_nav,
        arg_max(n.nav, n.nav_date) FILTER (WHERE n.nav_date <= (l.as_of - INTERVAL 1 YEAR)::DATE) AS b1,
        arg_max(n.nav, n.nav_date) FILTER (WHERE n.nav_date <= (l.as_of - INTERVAL 3 YEAR)::DATE) AS b3,
        arg_max(n.nav, n.nav_date) FILTER (WHERE n.nav_date <= (l.as_of - INTERVAL 5 YEAR)::DATE) AS b5
    FROM l JOIN clean_nav_history n ON n.amfi_code = l.amfi_code
    GROUP BY l.amfi_code, l.as_of, l.last_nav
)
SELECT amfi_code, as_of,
    (last_nav::DOUBLE / b1::DOUBLE - 1) * 100 AS return_1yr_pct,
    (pow(last_nav::DOUBLE / b3::DOUBLE, 1.0 / 3) - 1) * 100 AS return_3yr_pct,
    (pow(last_nav::DOUBLE / b5::DOUBLE, 1.0 / 5) - 1) * 100 AS return_5yr_pct
FROM b
