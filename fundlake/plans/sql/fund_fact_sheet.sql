-- Reference result of fund_fact_sheet over the raw tables, for tests.
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category, f.plan, f.benchmark, f.fund_manager,
    f.launch_date, f.expense_ratio_pct, f.exit_load_pct, f.risk_category, p.return_1yr_pct, p.return_3yr_pct,
    p.return_5yr_pct, p.benchmark_3yr_pct, round(p.return_3yr_pct - p.benchmark_3yr_pct, 2) AS alpha_3yr, p.beta,
    p.sharpe_ratio, p.sortino_ratio, p.max_drawdown_pct, p.aum_crore, p.morningstar_rating, p.risk_grade
FROM clean_fund_master f JOIN clean_scheme_performance p ON f.amfi_code = p.amfi_code
