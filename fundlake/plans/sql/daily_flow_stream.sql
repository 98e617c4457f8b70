-- Reference result of daily_flow_stream over the raw tables, for tests.
SELECT transaction_date, transaction_type, count(*) AS transactions, sum(amount_inr) AS amount_inr
FROM clean_investor_transactions GROUP BY transaction_date, transaction_type
