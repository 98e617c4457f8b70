-- Reference result of top_five_year_returns over the raw tables, for tests.
SELECT amfi_code, scheme_name, fund_house, category, return_1yr_pct, return_3yr_pct, return_5yr_pct, benchmark_3yr_pct,
    round(return_3yr_pct - benchmark_3yr_pct, 2) AS alpha_vs_benchmark, morningstar_rating
FROM clean_scheme_performance
ORDER BY return_5yr_pct DESC NULLS FIRST, amfi_code, scheme_name
LIMIT 10
