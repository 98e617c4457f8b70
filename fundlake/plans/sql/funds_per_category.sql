-- Reference result of funds_per_category over the raw tables, for tests.
SELECT category, count(*) AS total_funds FROM clean_fund_master GROUP BY category
