-- Reference result of distinct_value_report over the raw tables, for tests.
WITH v AS (
    SELECT DISTINCT 'fund_house' AS column_name, fund_house AS value FROM clean_fund_master
    UNION ALL SELECT DISTINCT 'category', category FROM clean_fund_master
    UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM clean_fund_master
    UNION ALL SELECT DISTINCT 'risk_category', risk_category FROM clean_fund_master
)
SELECT v.column_name, v.value, c.n AS distinct_count
FROM v JOIN (SELECT column_name, count(value) AS n FROM v GROUP BY column_name) c ON c.column_name = v.column_name
