-- Reference result of fund_nav_coverage over the raw tables, for tests.
SELECT f.amfi_code, f.scheme_name FROM clean_fund_master f
WHERE NOT EXISTS (SELECT 1 FROM clean_nav_history n WHERE n.amfi_code = f.amfi_code)
