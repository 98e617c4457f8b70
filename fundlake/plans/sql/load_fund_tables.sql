-- Reference result of load_fund_tables over the raw tables, for tests.
SELECT 'fund_master' AS table_name, count(*) AS row_count FROM clean_fund_master
UNION ALL SELECT 'nav_history' AS table_name, count(*) AS row_count FROM clean_nav_history
UNION ALL SELECT 'aum_by_fund_house' AS table_name, count(*) AS row_count FROM clean_aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, count(*) AS row_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'category_inflows' AS table_name, count(*) AS row_count FROM clean_category_inflows
UNION ALL SELECT 'industry_folio_count' AS table_name, count(*) AS row_count FROM clean_industry_folio_count
UNION ALL SELECT 'scheme_performance' AS table_name, count(*) AS row_count FROM clean_scheme_performance
UNION ALL SELECT 'investor_transactions' AS table_name, count(*) AS row_count FROM clean_investor_transactions
UNION ALL SELECT 'portfolio_holdings' AS table_name, count(*) AS row_count FROM clean_portfolio_holdings
UNION ALL SELECT 'benchmark_indices' AS table_name, count(*) AS row_count FROM clean_benchmark_indices
