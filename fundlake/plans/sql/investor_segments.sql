-- Reference result of investor_segments over the raw tables, for tests.
WITH s AS (
    SELECT *, CASE WHEN annual_income_lakh < 5 THEN 'Low (<5L)' WHEN annual_income_lakh < 15 THEN 'Middle (5-15L)'
        WHEN annual_income_lakh < 30 THEN 'Upper-Middle (15-30L)' ELSE 'High (30L+)' END AS income_segment
    FROM clean_investor_transactions
)
SELECT age_group, income_segment, count(DISTINCT investor_id) AS unique_investors,
    sign(sum(amount_inr)) * ((2 * abs((sum(amount_inr) * 100)::HUGEINT) + count(*) * 100) // (2 * count(*) * 100))
        AS avg_ticket_size,
    ((2000 * count(*) FILTER (WHERE transaction_type = 'SIP') + count(*)) // (2 * count(*))) / 10 AS sip_pct,
    ((2000 * count(*) FILTER (WHERE transaction_type = 'Lumpsum') + count(*)) // (2 * count(*))) / 10 AS lumpsum_pct
FROM s GROUP BY age_group, income_segment
