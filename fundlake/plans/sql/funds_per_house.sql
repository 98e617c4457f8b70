-- Reference result of funds_per_house over the raw tables, for tests.
SELECT fund_house, count(*) AS total_funds FROM clean_fund_master GROUP BY fund_house
