-- Reference result of payment_mode_mix over the raw tables, for tests.
SELECT payment_mode, transaction_type, count(*) AS transactions,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + count(*) * 100) // (2 * count(*) * 100))
        AS avg_amount
FROM clean_investor_transactions GROUP BY payment_mode, transaction_type
