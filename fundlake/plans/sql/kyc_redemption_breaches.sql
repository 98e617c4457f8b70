-- Reference result of kyc_redemption_breaches over the raw tables, for tests.
SELECT investor_id, transaction_date, count(*) AS redemptions, sum(amount_inr) AS redeemed_inr, sum(amount_inr) - 50000 AS excess_inr
FROM clean_investor_transactions WHERE transaction_type = 'Redemption'
GROUP BY ALL HAVING sum(amount_inr) > 50000 AND bool_or(kyc_status IS DISTINCT FROM 'Verified')
