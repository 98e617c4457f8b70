-- Reference result of missing_value_report over the raw tables, for tests.
WITH a AS (
    SELECT 'fund_master' AS table_name, count(*) AS rows, [
        {'c': 'amfi_code', 'n': count(*) FILTER (WHERE amfi_code IS NULL)},
        {'c': 'fund_house', 'n': count(*) FILTER (WHERE fund_house IS NULL)},
        {'c': 'scheme_name', 'n': count(*) FILTER (WHERE scheme_name IS NULL)},
        {'c': 'category', 'n': count(*) FILTER (WHERE category IS NULL)},
        {'c': 'sub_category', 'n': count(*) FILTER (WHERE sub_category IS NULL)},
        {'c': 'plan', 'n': count(*) FILTER (WHERE plan IS NULL)},
        {'c': 'launch_date', 'n': count(*) FILTER (WHERE launch_date IS NULL)},
        {'c': 'benchmark', 'n': count(*) FILTER (WHERE benchmark IS NULL)},
        {'c': 'expense_ratio_pct', 'n': count(*) FILTER (WHERE expense_ratio_pct IS NULL)},
        {'c': 'exit_load_pct', 'n': count(*) FILTER (WHERE exit_load_pct IS NULL)},
        {'c': 'min_sip_amount', 'n': count(*) FILTER (WHERE min_sip_amount IS NULL)},
        {'c': 'min_lumpsum_amount', 'n': count(*) FILTER (WHERE min_lumpsum_amount IS NULL)},
        {'c': 'fund_manager', 'n': count(*) FILTER (WHERE fund_manager IS NULL)},
        {'c': 'risk_category', 'n': count(*) FILTER (WHERE risk_category IS NULL)},
        {'c': 'sebi_category_code', 'n': count(*) FILTER (WHERE sebi_category_code IS NULL)},
        {'c': 'line_no', 'n': count(*) FILTER (WHERE line_no IS NULL)}
    ] AS l FROM fund_master
    UNION ALL SELECT 'nav_history' AS table_name, count(*) AS rows, [
        {'c': 'amfi_code', 'n': count(*) FILTER (WHERE amfi_code IS NULL)},
        {'c': 'date', 'n': count(*) FILTER (WHERE date IS NULL)},
        {'c': 'nav', 'n': count(*) FILTER (WHERE nav IS NULL)},
        {'c': 'line_no', 'n': count(*) FILTER (WHERE line_no IS NULL)}
    ] AS l FROM nav_history
    UNION ALL SELECT 'aum_by_fund_house' AS table_name, count(*) AS rows, [
        {'c': 'date', 'n': count(*) FILTER (WHERE date IS NULL)},
        {'c': 'fund_house', 'n': count(*) FILTER (WHERE fund_house IS NULL)},
        {'c': 'aum_lakh_crore', 'n': count(*) FILTER (WHERE aum_lakh_crore IS NULL)},
        {'c': 'aum_crore', 'n': count(*) FILTER (WHERE aum_crore IS NULL)},
        {'c': 'num_schemes', 'n': count(*) FILTER (WHERE num_schemes IS NULL)},
        {'c': 'line_no', 'n': count(*) FILTER (WHERE line_no IS NULL)}
    ] AS l FROM aum_by_fund_house
    UNION ALL SELECT 'monthly_sip_inflows' AS table_name, count(*) AS rows, [
        {'c': 'month', 'n': count(*) FILTER (WHERE month IS NULL)},
        {'c': 'sip_inflow_crore', 'n': count(*) FILTER (WHERE sip_inflow_crore IS NULL)},
        {'c': 'active_sip_accounts_crore', 'n': count(*) FILTER (WHERE active_sip_accounts_crore IS NULL)},
        {'c': 'new_sip_accounts_lakh', 'n': count(*) FILTER (WHERE new_sip_accounts_lakh IS NULL)},
        {'c': 'sip_aum_lakh_crore', 'n': count(*) FILTER (WHERE sip_aum_lakh_crore IS NULL)},
        {'c': 'yoy_growth_pct', 'n': count(*) FILTER (WHERE yoy_growth_pct IS NULL)}
    ] AS l FROM monthly_sip_inflows
    UNION ALL SELECT 'category_inflows' AS table_name, count(*) AS rows, [
        {'c': 'month', 'n': count(*) FILTER (WHERE month IS NULL)},
        {'c': 'category', 'n': count(*) FILTER (WHERE category IS NULL)},
        {'c': 'net_inflow_crore', 'n': count(*) FILTER (WHERE net_inflow_crore IS NULL)}
    ] AS l FROM category_inflows
    UNION ALL SELECT 'industry_folio_count' AS table_name, count(*) AS rows, [
        {'c': 'month', 'n': count(*) FILTER (WHERE month IS NULL)},
        {'c': 'total_folios_crore', 'n': count(*) FILTER (WHERE total_folios_crore IS NULL)},
        {'c': 'equity_folios_crore', 'n': count(*) FILTER (WHERE equity_folios_crore IS NULL)},
        {'c': 'debt_folios_crore', 'n': count(*) FILTER (WHERE debt_folios_crore IS NULL)},
        {'c': 'hybrid_folios_crore', 'n': count(*) FILTER (WHERE hybrid_folios_crore IS NULL)},
        {'c': 'others_folios_crore', 'n': count(*) FILTER (WHERE others_folios_crore IS NULL)}
    ] AS l FROM industry_folio_count
    UNION ALL SELECT 'scheme_performance' AS table_name, count(*) AS rows, [
        {'c': 'amfi_code', 'n': count(*) FILTER (WHERE amfi_code IS NULL)},
        {'c': 'scheme_name', 'n': count(*) FILTER (WHERE scheme_name IS NULL)},
        {'c': 'fund_house', 'n': count(*) FILTER (WHERE fund_house IS NULL)},
        {'c': 'category', 'n': count(*) FILTER (WHERE category IS NULL)},
        {'c': 'plan', 'n': count(*) FILTER (WHERE plan IS NULL)},
        {'c': 'return_1yr_pct', 'n': count(*) FILTER (WHERE return_1yr_pct IS NULL)},
        {'c': 'return_3yr_pct', 'n': count(*) FILTER (WHERE return_3yr_pct IS NULL)},
        {'c': 'return_5yr_pct', 'n': count(*) FILTER (WHERE return_5yr_pct IS NULL)},
        {'c': 'benchmark_3yr_pct', 'n': count(*) FILTER (WHERE benchmark_3yr_pct IS NULL)},
        {'c': 'alpha', 'n': count(*) FILTER (WHERE alpha IS NULL)},
        {'c': 'beta', 'n': count(*) FILTER (WHERE beta IS NULL)},
        {'c': 'sharpe_ratio', 'n': count(*) FILTER (WHERE sharpe_ratio IS NULL)},
        {'c': 'sortino_ratio', 'n': count(*) FILTER (WHERE sortino_ratio IS NULL)},
        {'c': 'std_dev_ann_pct', 'n': count(*) FILTER (WHERE std_dev_ann_pct IS NULL)},
        {'c': 'max_drawdown_pct', 'n': count(*) FILTER (WHERE max_drawdown_pct IS NULL)},
        {'c': 'aum_crore', 'n': count(*) FILTER (WHERE aum_crore IS NULL)},
        {'c': 'expense_ratio_pct', 'n': count(*) FILTER (WHERE expense_ratio_pct IS NULL)},
        {'c': 'morningstar_rating', 'n': count(*) FILTER (WHERE morningstar_rating IS NULL)},
        {'c': 'risk_grade', 'n': count(*) FILTER (WHERE risk_grade IS NULL)}
    ] AS l FROM scheme_performance
    UNION ALL SELECT 'investor_transactions' AS table_name, count(*) AS rows, [
        {'c': 'investor_id', 'n': count(*) FILTER (WHERE investor_id IS NULL)},
        {'c': 'transaction_date', 'n': count(*) FILTER (WHERE transaction_date IS NULL)},
        {'c': 'amfi_code', 'n': count(*) FILTER (WHERE amfi_code IS NULL)},
        {'c': 'transaction_type', 'n': count(*) FILTER (WHERE transaction_type IS NULL)},
        {'c': 'amount_inr', 'n': count(*) FILTER (WHERE amount_inr IS NULL)},
        {'c': 'state', 'n': count(*) FILTER (WHERE state IS NULL)},
        {'c': 'city', 'n': count(*) FILTER (WHERE city IS NULL)},
        {'c': 'city_tier', 'n': count(*) FILTER (WHERE city_tier IS NULL)},
        {'c': 'age_group', 'n': count(*) FILTER (WHERE age_group IS NULL)},
        {'c': 'gender', 'n': count(*) FILTER (WHERE gender IS NULL)},
        {'c': 'annual_income_lakh', 'n': count(*) FILTER (WHERE annual_income_lakh IS NULL)},
        {'c': 'payment_mode', 'n': count(*) FILTER (WHERE payment_mode IS NULL)},
        {'c': 'kyc_status', 'n': count(*) FILTER (WHERE kyc_status IS NULL)},
        {'c': 'received_at', 'n': count(*) FILTER (WHERE received_at IS NULL)}
    ] AS l FROM investor_transactions
    UNION ALL SELECT 'portfolio_holdings' AS table_name, count(*) AS rows, [
        {'c': 'amfi_code', 'n': count(*) FILTER (WHERE amfi_code IS NULL)},
        {'c': 'stock_symbol', 'n': count(*) FILTER (WHERE stock_symbol IS NULL)},
        {'c': 'stock_name', 'n': count(*) FILTER (WHERE stock_name IS NULL)},
        {'c': 'sector', 'n': count(*) FILTER (WHERE sector IS NULL)},
        {'c': 'weight_pct', 'n': count(*) FILTER (WHERE weight_pct IS NULL)},
        {'c': 'market_value_cr', 'n': count(*) FILTER (WHERE market_value_cr IS NULL)},
        {'c': 'current_price_inr', 'n': count(*) FILTER (WHERE current_price_inr IS NULL)},
        {'c': 'portfolio_date', 'n': count(*) FILTER (WHERE portfolio_date IS NULL)},
        {'c': 'line_no', 'n': count(*) FILTER (WHERE line_no IS NULL)}
    ] AS l FROM portfolio_holdings
    UNION ALL SELECT 'benchmark_indices' AS table_name, count(*) AS rows, [
        {'c': 'date', 'n': count(*) FILTER (WHERE date IS NULL)},
        {'c': 'index_name', 'n': count(*) FILTER (WHERE index_name IS NULL)},
        {'c': 'close_value', 'n': count(*) FILTER (WHERE close_value IS NULL)},
        {'c': 'line_no', 'n': count(*) FILTER (WHERE line_no IS NULL)}
    ] AS l FROM benchmark_indices
), u AS (SELECT table_name, rows, unnest(l) AS s FROM a)
SELECT table_name, s.c AS column_name, s.n AS null_count, ((2 * 10000 * s.n + rows) // (2 * rows)) / 100 AS null_pct
FROM u WHERE s.n > 0
