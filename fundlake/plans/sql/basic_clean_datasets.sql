-- Reference result of basic_clean_datasets over the raw tables, for tests.
SELECT 'fund_master' AS dataset, (SELECT count(*) FROM fund_master) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no, launch_date), CASE WHEN regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(launch_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(launch_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(launch_date, '%d-%m-%Y')::DATE WHEN regexp_full_match(launch_date, '\d{4}-\d{2}') THEN try_strptime(launch_date || '-01', '%Y-%m-%d')::DATE END AS _d FROM fund_master)) AS rows_out
UNION ALL SELECT 'nav_history' AS dataset, (SELECT count(*) FROM nav_history) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no, date), CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(date, '%d-%m-%Y')::DATE WHEN regexp_full_match(date, '\d{4}-\d{2}') THEN try_strptime(date || '-01', '%Y-%m-%d')::DATE END AS _d FROM nav_history)) AS rows_out
UNION ALL SELECT 'aum_by_fund_house' AS dataset, (SELECT count(*) FROM aum_by_fund_house) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no, date), CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(date, '%d-%m-%Y')::DATE WHEN regexp_full_match(date, '\d{4}-\d{2}') THEN try_strptime(date || '-01', '%Y-%m-%d')::DATE END AS _d FROM aum_by_fund_house)) AS rows_out
UNION ALL SELECT 'monthly_sip_inflows' AS dataset, (SELECT count(*) FROM monthly_sip_inflows) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (month), CASE WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN try_strptime(month, '%Y-%m-%d')::DATE WHEN regexp_full_match(month, '\d{2}-\d{2}-\d{4}') THEN try_strptime(month, '%d-%m-%Y')::DATE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN try_strptime(month || '-01', '%Y-%m-%d')::DATE END AS _d FROM monthly_sip_inflows)) AS rows_out
UNION ALL SELECT 'category_inflows' AS dataset, (SELECT count(*) FROM category_inflows) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (month), CASE WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN try_strptime(month, '%Y-%m-%d')::DATE WHEN regexp_full_match(month, '\d{2}-\d{2}-\d{4}') THEN try_strptime(month, '%d-%m-%Y')::DATE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN try_strptime(month || '-01', '%Y-%m-%d')::DATE END AS _d FROM category_inflows)) AS rows_out
UNION ALL SELECT 'industry_folio_count' AS dataset, (SELECT count(*) FROM industry_folio_count) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (month), CASE WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN try_strptime(month, '%Y-%m-%d')::DATE WHEN regexp_full_match(month, '\d{2}-\d{2}-\d{4}') THEN try_strptime(month, '%d-%m-%Y')::DATE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN try_strptime(month || '-01', '%Y-%m-%d')::DATE END AS _d FROM industry_folio_count)) AS rows_out
UNION ALL SELECT 'scheme_performance' AS dataset, (SELECT count(*) FROM scheme_performance) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_performance)) AS rows_out
UNION ALL SELECT 'investor_transactions' AS dataset, (SELECT count(*) FROM investor_transactions) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (transaction_date), CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(transaction_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(transaction_date, '%d-%m-%Y')::DATE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}') THEN try_strptime(transaction_date || '-01', '%Y-%m-%d')::DATE END AS _d FROM investor_transactions)) AS rows_out
UNION ALL SELECT 'portfolio_holdings' AS dataset, (SELECT count(*) FROM portfolio_holdings) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no, portfolio_date), CASE WHEN regexp_full_match(portfolio_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(portfolio_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(portfolio_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(portfolio_date, '%d-%m-%Y')::DATE WHEN regexp_full_match(portfolio_date, '\d{4}-\d{2}') THEN try_strptime(portfolio_date || '-01', '%Y-%m-%d')::DATE END AS _d FROM portfolio_holdings)) AS rows_out
UNION ALL SELECT 'benchmark_indices' AS dataset, (SELECT count(*) FROM benchmark_indices) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no, date), CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(date, '%d-%m-%Y')::DATE WHEN regexp_full_match(date, '\d{4}-\d{2}') THEN try_strptime(date || '-01', '%Y-%m-%d')::DATE END AS _d FROM benchmark_indices)) AS rows_out
