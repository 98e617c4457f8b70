-- Reference result of cleaning_run_summary over the raw tables, for tests.
SELECT 'fund_master' AS dataset, (SELECT count(*) FROM fund_master) AS rows_in, (SELECT count(*) FROM clean_fund_master) AS rows_out, (SELECT count(*) FROM fund_master) - (SELECT count(*) FROM clean_fund_master) AS rows_dropped
UNION ALL SELECT 'nav_history' AS dataset, (SELECT count(*) FROM nav_history) AS rows_in, (SELECT count(*) FROM clean_nav_history) AS rows_out, (SELECT count(*) FROM nav_history) - (SELECT count(*) FROM clean_nav_history) AS rows_dropped
UNION ALL SELECT 'aum_by_fund_house' AS dataset, (SELECT count(*) FROM aum_by_fund_house) AS rows_in, (SELECT count(*) FROM clean_aum_by_fund_house) AS rows_out, (SELECT count(*) FROM aum_by_fund_house) - (SELECT count(*) FROM clean_aum_by_fund_house) AS rows_dropped
UNION ALL SELECT 'monthly_sip_inflows' AS dataset, (SELECT count(*) FROM monthly_sip_inflows) AS rows_in, (SELECT count(*) FROM clean_monthly_sip_inflows) AS rows_out, (SELECT count(*) FROM monthly_sip_inflows) - (SELECT count(*) FROM clean_monthly_sip_inflows) AS rows_dropped
UNION ALL SELECT 'category_inflows' AS dataset, (SELECT count(*) FROM category_inflows) AS rows_in, (SELECT count(*) FROM clean_category_inflows) AS rows_out, (SELECT count(*) FROM category_inflows) - (SELECT count(*) FROM clean_category_inflows) AS rows_dropped
UNION ALL SELECT 'industry_folio_count' AS dataset, (SELECT count(*) FROM industry_folio_count) AS rows_in, (SELECT count(*) FROM clean_industry_folio_count) AS rows_out, (SELECT count(*) FROM industry_folio_count) - (SELECT count(*) FROM clean_industry_folio_count) AS rows_dropped
UNION ALL SELECT 'scheme_performance' AS dataset, (SELECT count(*) FROM scheme_performance) AS rows_in, (SELECT count(*) FROM clean_scheme_performance) AS rows_out, (SELECT count(*) FROM scheme_performance) - (SELECT count(*) FROM clean_scheme_performance) AS rows_dropped
UNION ALL SELECT 'investor_transactions' AS dataset, (SELECT count(*) FROM investor_transactions) AS rows_in, (SELECT count(*) FROM clean_investor_transactions) AS rows_out, (SELECT count(*) FROM investor_transactions) - (SELECT count(*) FROM clean_investor_transactions) AS rows_dropped
UNION ALL SELECT 'portfolio_holdings' AS dataset, (SELECT count(*) FROM portfolio_holdings) AS rows_in, (SELECT count(*) FROM clean_portfolio_holdings) AS rows_out, (SELECT count(*) FROM portfolio_holdings) - (SELECT count(*) FROM clean_portfolio_holdings) AS rows_dropped
UNION ALL SELECT 'benchmark_indices' AS dataset, (SELECT count(*) FROM benchmark_indices) AS rows_in, (SELECT count(*) FROM clean_benchmark_indices) AS rows_out, (SELECT count(*) FROM benchmark_indices) - (SELECT count(*) FROM clean_benchmark_indices) AS rows_dropped
