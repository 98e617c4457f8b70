-- Reference result of fund_code_cascade over the raw tables, for tests.
WITH r AS (SELECT DISTINCT old_amfi_code, new_amfi_code FROM fund_code_changes),
c AS (
    SELECT amfi_code FROM clean_nav_history UNION ALL SELECT amfi_code FROM clean_scheme_performance
    UNION ALL SELECT amfi_code FROM clean_investor_transactions UNION ALL SELECT amfi_code FROM clean_portfolio_holdings
), cc AS (SELECT amfi_code, count(*) AS n FROM c GROUP BY amfi_code)
SELECT r.old_amfi_code, r.new_amfi_code,
    CASE WHEN NOT EXISTS (SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = r.old_amfi_code) THEN 'unknown_code'
         WHEN EXISTS (SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = r.new_amfi_code) THEN 'key_conflict'
         WHEN r.new_amfi_code IS NOT NULL THEN 'updated'
         WHEN coalesce(cc.n, 0) > 0 THEN 'blocked_delete'
         ELSE 'deleted' END AS outcome,
    coalesce(cc.n, 0) AS child_rows
FROM r LEFT JOIN cc ON cc.amfi_code = r.old_amfi_code
