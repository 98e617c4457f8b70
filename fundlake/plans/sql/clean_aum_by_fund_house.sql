-- Reference result of clean_aum_by_fund_house over the raw tables, for tests.
SELECT * FROM clean_aum_by_fund_house
