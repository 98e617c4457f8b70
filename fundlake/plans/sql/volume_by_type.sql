-- Reference result of volume_by_type over the raw tables, for tests.
SELECT transaction_type, count(*) AS transaction_count, sum(amount_inr) AS total_amount_inr,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + count(*) * 100) // (2 * count(*) * 100))
        AS avg_ticket_size_inr,
    ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 10 AS pct_of_total
FROM clean_investor_transactions GROUP BY transaction_type
