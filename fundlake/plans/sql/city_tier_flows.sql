-- Reference result of city_tier_flows over the raw tables, for tests.
SELECT city_tier, count(*) AS transaction_count, count(DISTINCT investor_id) AS unique_investors,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + 10000000) // 20000000) / 100
        AS total_inflow_crore,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + count(*) * 100) // (2 * count(*) * 100))
        AS avg_ticket_size,
    ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 10 AS pct_transactions
FROM clean_investor_transactions WHERE transaction_type IN ('SIP', 'Lumpsum')
GROUP BY city_tier
