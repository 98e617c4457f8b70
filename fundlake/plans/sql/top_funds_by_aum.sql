-- Reference result of top_funds_by_aum over the raw tables, for tests.
SELECT amfi_code, scheme_name, fund_house, category, aum_crore FROM clean_scheme_performance
WHERE aum_crore IS NOT NULL ORDER BY aum_crore DESC, amfi_code, scheme_name LIMIT 5
