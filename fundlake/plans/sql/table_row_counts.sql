-- Reference result of table_row_counts over the raw tables, for tests.
SELECT 'fund_master' AS table_name, count(*) AS row_count FROM clean_fund_master
UNION ALL SELECT 'nav_history', count(*) FROM clean_nav_history
UNION ALL SELECT 'aum_by_fund_house', count(*) FROM clean_aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows', count(*) FROM clean_monthly_sip_inflows
UNION ALL SELECT 'category_inflows', count(*) FROM clean_category_inflows
UNION ALL SELECT 'industry_folio_count', count(*) FROM clean_industry_folio_count
UNION ALL SELECT 'scheme_performance', count(*) FROM clean_scheme_performance
UNION ALL SELECT 'investor_transactions', count(*) FROM clean_investor_transactions
UNION ALL SELECT 'portfolio_holdings', count(*) FROM clean_portfolio_holdings
UNION ALL SELECT 'benchmark_indices', count(*) FROM clean_benchmark_indices
