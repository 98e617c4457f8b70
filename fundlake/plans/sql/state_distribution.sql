-- Reference result of state_distribution over the raw tables, for tests.
SELECT state, city_tier, count(DISTINCT investor_id) AS unique_investors, count(*) AS total_transactions,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + 10000000) // 20000000) / 100
        AS total_inflow_crore,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + count(*) * 100) // (2 * count(*) * 100))
        AS avg_ticket_size
FROM clean_investor_transactions GROUP BY state, city_tier
ORDER BY total_inflow_crore DESC, state ASC NULLS LAST, city_tier ASC NULLS LAST
LIMIT 20
