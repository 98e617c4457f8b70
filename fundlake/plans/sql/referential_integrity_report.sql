-- Reference result of referential_integrity_report over the raw tables, for tests.
WITH o AS (
    SELECT 'nav_history' AS child, count(DISTINCT c.amfi_code) AS orphan_codes FROM clean_nav_history c WHERE NOT EXISTS (SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = c.amfi_code)
    UNION ALL SELECT 'scheme_performance' AS child, count(DISTINCT c.amfi_code) AS orphan_codes FROM clean_scheme_performance c WHERE NOT EXISTS (SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = c.amfi_code)
    UNION ALL SELECT 'investor_transactions' AS child, count(DISTINCT c.amfi_code) AS orphan_codes FROM clean_investor_transactions c WHERE NOT EXISTS (SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = c.amfi_code)
    UNION ALL SELECT 'portfolio_holdings' AS child, count(DISTINCT c.amfi_code) AS orphan_codes FROM clean_portfolio_holdings c WHERE NOT EXISTS (SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = c.amfi_code)
)
SELECT child, orphan_codes, CASE WHEN orphan_codes = 0 THEN 'REFERENTIAL_INTEGRITY_PASS' ELSE 'REFERENTIAL_INTEGRITY_FAIL' END AS status FROM o
