-- Reference result of investor_demographics over the raw tables, for tests.
SELECT age_group, gender, count(DISTINCT investor_id) AS unique_investors, count(*) AS total_transactions
FROM clean_investor_transactions GROUP BY age_group, gender
