-- Reference result of top_one_year_returns over the raw tables, for tests.
SELECT * FROM clean_scheme_performance ORDER BY return_1yr_pct DESC NULLS FIRST, amfi_code, scheme_name LIMIT 10
