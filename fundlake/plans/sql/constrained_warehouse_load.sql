-- Reference result of constrained_warehouse_load over the raw tables, for tests.
WITH funds AS (
    SELECT amfi_code FROM clean_fund_master WHERE amfi_code IS NOT NULL AND fund_house IS NOT NULL AND scheme_name IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL AND plan IS NOT NULL AND expense_ratio_pct IS NOT NULL AND min_sip_amount IS NOT NULL AND min_lumpsum_amount IS NOT NULL AND risk_category IS NOT NULL
        AND coalesce(plan IN ('Direct', 'Regular'), true) AND coalesce(expense_ratio_pct BETWEEN 0 AND 2.5, true) AND coalesce(exit_load_pct BETWEEN 0 AND 5, true) AND coalesce(min_sip_amount > 0, true) AND coalesce(min_lumpsum_amount > 0, true)
        AND coalesce(length(fund_house) <= 200, true) AND coalesce(length(scheme_name) <= 500, true) AND coalesce(length(category) <= 100, true) AND coalesce(length(sub_category) <= 100, true) AND coalesce(length(plan) <= 100, true) AND coalesce(length(benchmark) <= 200, true) AND coalesce(length(fund_manager) <= 300, true) AND coalesce(length(risk_category) <= 50, true) AND coalesce(length(sebi_category_code) <= 20, true)
),
loads AS (
    SELECT 'fund_master' AS table_name, (SELECT count(*) FROM clean_fund_master) AS rows_in, (
        SELECT count(DISTINCT (amfi_code)) FROM clean_fund_master WHERE amfi_code IS NOT NULL AND fund_house IS NOT NULL AND scheme_name IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL AND plan IS NOT NULL AND expense_ratio_pct IS NOT NULL AND min_sip_amount IS NOT NULL AND min_lumpsum_amount IS NOT NULL AND risk_category IS NOT NULL
        AND coalesce(plan IN ('Direct', 'Regular'), true) AND coalesce(expense_ratio_pct BETWEEN 0 AND 2.5, true) AND coalesce(exit_load_pct BETWEEN 0 AND 5, true) AND coalesce(min_sip_amount > 0, true) AND coalesce(min_lumpsum_amount > 0, true)
        AND coalesce(length(fund_house) <= 200, true) AND coalesce(length(scheme_name) <= 500, true) AND coalesce(length(category) <= 100, true) AND coalesce(length(sub_category) <= 100, true) AND coalesce(length(plan) <= 100, true) AND coalesce(length(benchmark) <= 200, true) AND coalesce(length(fund_manager) <= 300, true) AND coalesce(length(risk_category) <= 50, true) AND coalesce(length(sebi_category_code) <= 20, true)
    ) AS rows_loaded
    UNION ALL
    SELECT 'nav_history' AS table_name, (SELECT count(*) FROM clean_nav_history) AS rows_in, (
        SELECT count(DISTINCT (amfi_code, nav_date)) FROM clean_nav_history WHERE amfi_code IS NOT NULL AND nav_date IS NOT NULL AND nav IS NOT NULL
        AND coalesce(nav > 0, true)
        AND amfi_code IN (SELECT amfi_code FROM funds)
    ) AS rows_loaded
    UNION ALL
    SELECT 'aum_by_fund_house' AS table_name, (SELECT count(*) FROM clean_aum_by_fund_house) AS rows_in, (
        SELECT count(DISTINCT (snapshot_date, fund_house)) FROM clean_aum_by_fund_house WHERE snapshot_date IS NOT NULL AND fund_house IS NOT NULL AND aum_crore IS NOT NULL
        AND coalesce(aum_crore >= 0, true) AND coalesce(num_schemes >= 0, true)
        AND coalesce(length(fund_house) <= 200, true)
    ) AS rows_loaded
    UNION ALL
    SELECT 'monthly_sip_inflows' AS table_name, (SELECT count(*) FROM clean_monthly_sip_inflows) AS rows_in, (
        SELECT count(DISTINCT (month)) FROM clean_monthly_sip_inflows WHERE month IS NOT NULL AND sip_inflow_crore IS NOT NULL
        AND coalesce(sip_inflow_crore >= 0, true)
    ) AS rows_loaded
    UNION ALL
    SELECT 'category_inflows' AS table_name, (SELECT count(*) FROM clean_category_inflows) AS rows_in, (
        SELECT count(DISTINCT (month, category)) FROM clean_category_inflows WHERE month IS NOT NULL AND category IS NOT NULL AND net_inflow_crore IS NOT NULL
        AND coalesce(length(category) <= 100, true)
    ) AS rows_loaded
    UNION ALL
    SELECT 'industry_folio_count' AS table_name, (SELECT count(*) FROM clean_industry_folio_count) AS rows_in, (
        SELECT count(DISTINCT (month)) FROM clean_industry_folio_count WHERE month IS NOT NULL AND total_folios_crore IS NOT NULL
    ) AS rows_loaded
    UNION ALL
    SELECT 'scheme_performance' AS table_name, (SELECT count(*) FROM clean_scheme_performance) AS rows_in, (
        SELECT count(DISTINCT (amfi_code)) FROM clean_scheme_performance WHERE amfi_code IS NOT NULL
        AND coalesce(morningstar_rating BETWEEN 1 AND 5, true) AND coalesce(max_drawdown_pct <= 0, true)
        AND coalesce(length(scheme_name) <= 500, true) AND coalesce(length(fund_house) <= 200, true) AND coalesce(length(category) <= 100, true) AND coalesce(length(plan) <= 100, true) AND coalesce(length(risk_grade) <= 50, true)
        AND amfi_code IN (SELECT amfi_code FROM funds)
    ) AS rows_loaded
    UNION ALL
    SELECT 'investor_transactions' AS table_name, (SELECT count(*) FROM clean_investor_transactions) AS rows_in, (
        SELECT count(*) FROM clean_investor_transactions WHERE investor_id IS NOT NULL AND transaction_date IS NOT NULL AND amfi_code IS NOT NULL AND transaction_type IS NOT NULL AND amount_inr IS NOT NULL
        AND coalesce(transaction_type IN ('SIP', 'Lumpsum', 'Redemption', 'Switch'), true) AND coalesce(amount_inr > 0, true) AND coalesce(city_tier IN ('T30', 'B30'), true) AND coalesce(gender IN ('Male', 'Female', 'Other'), true) AND coalesce(kyc_status IN ('Verified', 'Pending'), true) AND coalesce(annual_income_lakh >= 0, true)
        AND coalesce(length(investor_id) <= 20, true) AND coalesce(length(state) <= 100, true) AND coalesce(length(city) <= 100, true) AND coalesce(length(age_group) <= 20, true) AND coalesce(length(payment_mode) <= 50, true)
        AND amfi_code IN (SELECT amfi_code FROM funds)
    ) AS rows_loaded
    UNION ALL
    SELECT 'portfolio_holdings' AS table_name, (SELECT count(*) FROM clean_portfolio_holdings) AS rows_in, (
        SELECT count(DISTINCT (amfi_code, stock_symbol, portfolio_date)) FROM clean_portfolio_holdings WHERE amfi_code IS NOT NULL AND stock_symbol IS NOT NULL AND stock_name IS NOT NULL AND weight_pct IS NOT NULL AND portfolio_date IS NOT NULL
        AND coalesce(weight_pct BETWEEN 0 AND 100, true) AND coalesce(current_price_inr > 0, true)
        AND coalesce(length(stock_symbol) <= 20, true) AND coalesce(length(stock_name) <= 300, true) AND coalesce(length(sector) <= 100, true)
        AND amfi_code IN (SELECT amfi_code FROM funds)
    ) AS rows_loaded
    UNION ALL
    SELECT 'benchmark_indices' AS table_name, (SELECT count(*) FROM clean_benchmark_indices) AS rows_in, (
        SELECT count(DISTINCT (index_date, index_name)) FROM clean_benchmark_indices WHERE index_date IS NOT NULL AND index_name IS NOT NULL AND close_value IS NOT NULL
        AND coalesce(close_value > 0, true)
        AND coalesce(length(index_name) <= 100, true)
    ) AS rows_loaded
)
SELECT *, rows_in - rows_loaded AS rows_rejected FROM loads
