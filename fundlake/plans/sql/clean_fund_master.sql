-- Reference result of clean_fund_master over the raw tables, for tests.
SELECT * FROM clean_fund_master
