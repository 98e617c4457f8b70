-- Reference result of star_schema_build over the raw tables, for tests.
WITH b AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (
        SELECT nav_date AS d FROM clean_nav_history
        UNION ALL SELECT transaction_date FROM clean_investor_transactions
        UNION ALL SELECT portfolio_date FROM clean_portfolio_holdings
    )
)
SELECT 'dim_fund' AS table_name, count(*) AS row_count FROM clean_fund_master
UNION ALL SELECT 'dim_date', (SELECT date_diff('day', lo, hi) + 1 FROM b)
UNION ALL SELECT 'fact_nav', count(*) FROM clean_nav_history
UNION ALL SELECT 'fact_transactions', count(*) FROM clean_investor_transactions
UNION ALL SELECT 'fact_holdings', count(*) FROM clean_portfolio_holdings
UNION ALL SELECT 'fact_performance', count(*) FROM clean_scheme_performance
