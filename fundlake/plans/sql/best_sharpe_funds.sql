-- Reference result of best_sharpe_funds over the raw tables, for tests.
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, p.return_3yr_pct, p.std_dev_ann_pct, p.sharpe_ratio,
    p.sortino_ratio, p.max_drawdown_pct, p.risk_grade
FROM clean_fund_master f JOIN clean_scheme_performance p ON f.amfi_code = p.amfi_code
WHERE p.sharpe_ratio > 0
