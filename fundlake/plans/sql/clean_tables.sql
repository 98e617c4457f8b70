-- Clean tables in DuckDB over the raw landed tables, as common table expressions.
-- ws.c holds the white-space characters that trimming removes.
ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760)
        || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
        || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
fm_t AS (
    SELECT amfi_code, trim(fund_house, w.c) AS fund_house, trim(scheme_name, w.c) AS scheme_name,
        trim(category, w.c) AS category, trim(sub_category, w.c) AS sub_category, trim(plan, w.c) AS plan,
        trim(launch_date, w.c) AS launch_date, trim(benchmark, w.c) AS benchmark, expense_ratio_pct, exit_load_pct,
        min_sip_amount, min_lumpsum_amount, trim(fund_manager, w.c) AS fund_manager,
        trim(risk_category, w.c) AS risk_category, trim(sebi_category_code, w.c) AS sebi_category_code, line_no
    FROM fund_master, ws w
),
clean_fund_master AS (
    SELECT amfi_code, fund_house, scheme_name, category, sub_category, plan,
        CASE WHEN regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(launch_date, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(launch_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(launch_date, '%d-%m-%Y')::DATE
        END AS launch_date,
        benchmark, expense_ratio_pct, exit_load_pct, min_sip_amount, min_lumpsum_amount, fund_manager, risk_category,
        sebi_category_code
    FROM fm_t
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY line_no) = 1
),
nav_t AS (
    SELECT amfi_code, trim(date, w.c) AS d, nav, line_no FROM nav_history, ws w
),
nav_p AS (
    SELECT amfi_code,
        CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}') THEN try_strptime(d, '%d-%m-%Y')::DATE END AS nav_date,
        nav, line_no
    FROM nav_t
),
clean_nav_history AS (
    SELECT amfi_code, nav_date, nav FROM nav_p
    WHERE nav_date IS NOT NULL AND nav > 0
    QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY line_no) = 1
),
aum_t AS (
    SELECT trim(date, w.c) AS d, trim(fund_house, w.c) AS fund_house, aum_lakh_crore, aum_crore, num_schemes, line_no
    FROM aum_by_fund_house, ws w
),
clean_aum_by_fund_house AS (
    SELECT CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}') THEN try_strptime(d, '%d-%m-%Y')::DATE END AS snapshot_date,
        fund_house, aum_lakh_crore, aum_crore, num_schemes
    FROM aum_t
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, fund_house ORDER BY line_no) = 1
),
clean_monthly_sip_inflows AS (
    SELECT CASE WHEN regexp_full_match(trim(month, w.c), '\d{4}-\d{2}')
                THEN try_strptime(trim(month, w.c) || '-01', '%Y-%m-%d')::DATE END AS month,
        sip_inflow_crore, active_sip_accounts_crore, new_sip_accounts_lakh, sip_aum_lakh_crore, yoy_growth_pct
    FROM monthly_sip_inflows, ws w
),
clean_category_inflows AS (
    SELECT CASE WHEN regexp_full_match(trim(month, w.c), '\d{4}-\d{2}')
                THEN try_strptime(trim(month, w.c) || '-01', '%Y-%m-%d')::DATE END AS month,
        trim(category, w.c) AS category, net_inflow_crore
    FROM category_inflows, ws w
),
clean_industry_folio_count AS (
    SELECT CASE WHEN regexp_full_match(trim(month, w.c), '\d{4}-\d{2}')
                THEN try_strptime(trim(month, w.c) || '-01', '%Y-%m-%d')::DATE END AS month,
        total_folios_crore, equity_folios_crore, debt_folios_crore, hybrid_folios_crore, others_folios_crore
    FROM industry_folio_count, ws w
),
clean_scheme_performance AS (
    SELECT amfi_code, trim(scheme_name, w.c) AS scheme_name, trim(fund_house, w.c) AS fund_house,
        trim(category, w.c) AS category, trim(plan, w.c) AS plan, return_1yr_pct, return_3yr_pct, return_5yr_pct,
        benchmark_3yr_pct, alpha, beta, sharpe_ratio, sortino_ratio, std_dev_ann_pct, -abs(max_drawdown_pct) AS max_drawdown_pct,
        aum_crore, expense_ratio_pct, morningstar_rating, risk_grade
    FROM scheme_performance, ws w
),
tx_t AS (
    SELECT investor_id, trim(transaction_date, w.c) AS d, amfi_code, trim(transaction_type, w.c) AS transaction_type,
        amount_inr, state, city, trim(city_tier, w.c) AS city_tier, trim(age_group, w.c) AS age_group,
        trim(gender, w.c) AS gender, annual_income_lakh, trim(payment_mode, w.c) AS payment_mode,
        trim(kyc_status, w.c) AS kyc_status, received_at
    FROM investor_transactions, ws w
),
tx_n AS (
    SELECT investor_id,
        CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}') THEN try_strptime(d, '%d-%m-%Y')::DATE END AS transaction_date,
        amfi_code,
        upper(array_to_string(list_transform(regexp_extract_all(transaction_type, '\pL+|\PL'),
            lambda x: upper(x[1]) || lower(x[2:])), '')) AS type_u,
        amount_inr, state, city,
        upper(array_to_string(list_transform(regexp_extract_all(city_tier, '\pL+|\PL'),
            lambda x: upper(x[1]) || lower(x[2:])), '')) AS city_tier,
        array_to_string(list_transform(regexp_extract_all(age_group, '\pL+|\PL'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS age_group,
        array_to_string(list_transform(regexp_extract_all(gender, '\pL+|\PL'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS gender,
        annual_income_lakh,
        array_to_string(list_transform(regexp_extract_all(payment_mode, '\pL+|\PL'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS payment_mode,
        array_to_string(list_transform(regexp_extract_all(kyc_status, '\pL+|\PL'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS kyc_status,
        received_at
    FROM tx_t
),
clean_investor_transactions AS (
    SELECT investor_id, transaction_date, amfi_code,
        CASE type_u WHEN 'SIP' THEN 'SIP' WHEN 'LUMPSUM' THEN 'Lumpsum' WHEN 'REDEMPTION' THEN 'Redemption'
                    WHEN 'SWITCH' THEN 'Switch' ELSE type_u END AS transaction_type,
        amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode, kyc_status, received_at
    FROM tx_n
    WHERE transaction_date IS NOT NULL AND amount_inr > 0
),
ph_t AS (
    SELECT amfi_code, upper(trim(stock_symbol, w.c)) AS stock_symbol, trim(stock_name, w.c) AS stock_name,
        trim(sector, w.c) AS sector, weight_pct, market_value_cr, current_price_inr, trim(portfolio_date, w.c) AS d
    FROM portfolio_holdings, ws w
),
clean_portfolio_holdings AS (
    SELECT amfi_code, stock_symbol, stock_name, sector, weight_pct, market_value_cr, current_price_inr,
        CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}') THEN try_strptime(d, '%d-%m-%Y')::DATE END AS portfolio_date
    FROM ph_t
),
bi_t AS (
    SELECT trim(date, w.c) AS d, trim(index_name, w.c) AS index_name, close_value, line_no FROM benchmark_indices, ws w
),
bi_p AS (
    SELECT CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}') THEN try_strptime(d, '%d-%m-%Y')::DATE END AS index_date,
        index_name, close_value, line_no
    FROM bi_t
),
clean_benchmark_indices AS (
    SELECT index_date, index_name, close_value FROM bi_p
    WHERE index_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_date, index_name ORDER BY line_no) = 1
)
