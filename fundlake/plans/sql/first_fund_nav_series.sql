-- Reference result of first_fund_nav_series over the raw tables, for tests.
WITH f AS (SELECT amfi_code FROM fund_master GROUP BY amfi_code ORDER BY min(line_no) LIMIT 3)
SELECT n.amfi_code, substring(m.scheme_name, 1, 30) AS label, n.nav_date, n.nav
FROM clean_nav_history n JOIN f ON f.amfi_code = n.amfi_code
LEFT JOIN clean_fund_master m ON m.amfi_code = n.amfi_code
