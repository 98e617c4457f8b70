-- Reference result of top_rated_funds over the raw tables, for tests.
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.plan, p.morningstar_rating, p.return_3yr_pct, p.sharpe_ratio
FROM clean_fund_master f JOIN clean_scheme_performance p ON f.amfi_code = p.amfi_code
WHERE p.morningstar_rating = 5
