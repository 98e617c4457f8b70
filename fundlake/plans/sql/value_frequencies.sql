-- Reference result of value_frequencies over the raw tables, for tests.
SELECT 'fund_master' AS table_name, 'category' AS column_name, category AS value, count(*) AS frequency
FROM clean_fund_master WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'fund_master', 'fund_house', fund_house, count(*) FROM clean_fund_master
WHERE fund_house IS NOT NULL GROUP BY fund_house
UNION ALL SELECT 'fund_master', 'risk_category', risk_category, count(*) FROM clean_fund_master
WHERE risk_category IS NOT NULL GROUP BY risk_category
UNION ALL SELECT 'investor_transactions', 'transaction_type', transaction_type, count(*) FROM clean_investor_transactions
WHERE transaction_type IS NOT NULL GROUP BY transaction_type
