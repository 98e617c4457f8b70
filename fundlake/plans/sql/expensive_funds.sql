-- Reference result of expensive_funds over the raw tables, for tests.
SELECT amfi_code, scheme_name, fund_house, sub_category, plan, expense_ratio_pct
FROM clean_fund_master WHERE expense_ratio_pct > 1.5
