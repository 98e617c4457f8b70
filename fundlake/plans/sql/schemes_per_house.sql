-- Reference result of schemes_per_house over the raw tables, for tests.
SELECT fund_house, count(*) AS total_schemes,
    count(*) FILTER (WHERE plan = 'Direct') AS direct_plans,
    count(*) FILTER (WHERE plan = 'Regular') AS regular_plans
FROM clean_fund_master GROUP BY fund_house
