-- Reference result of profile_tables over the raw tables, for tests.
SELECT 'fund_master' AS table_name, count(*) AS row_count, 16 AS column_count FROM fund_master
UNION ALL SELECT 'nav_history' AS table_name, count(*) AS row_count, 4 AS column_count FROM nav_history
UNION ALL SELECT 'aum_by_fund_house' AS table_name, count(*) AS row_count, 6 AS column_count FROM aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, count(*) AS row_count, 6 AS column_count FROM monthly_sip_inflows
UNION ALL SELECT 'category_inflows' AS table_name, count(*) AS row_count, 3 AS column_count FROM category_inflows
UNION ALL SELECT 'industry_folio_count' AS table_name, count(*) AS row_count, 6 AS column_count FROM industry_folio_count
UNION ALL SELECT 'scheme_performance' AS table_name, count(*) AS row_count, 19 AS column_count FROM scheme_performance
UNION ALL SELECT 'investor_transactions' AS table_name, count(*) AS row_count, 14 AS column_count FROM investor_transactions
UNION ALL SELECT 'portfolio_holdings' AS table_name, count(*) AS row_count, 9 AS column_count FROM portfolio_holdings
UNION ALL SELECT 'benchmark_indices' AS table_name, count(*) AS row_count, 4 AS column_count FROM benchmark_indices
