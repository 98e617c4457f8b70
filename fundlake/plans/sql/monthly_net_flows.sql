-- Reference result of monthly_net_flows over the raw tables, for tests.
WITH m AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month,
        coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0) AS invested_inr,
        coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS redeemed_inr,
        count(*) AS transactions
    FROM clean_investor_transactions GROUP BY 1
), l AS (SELECT *, lag(invested_inr) OVER (ORDER BY month) AS prev FROM m)
SELECT month, invested_inr, redeemed_inr, invested_inr - redeemed_inr AS net_inr, transactions,
    CASE WHEN prev IS NOT NULL AND prev <> 0 THEN sign((invested_inr - prev) * prev) * ((2 * abs(((invested_inr - prev) * 100)::HUGEINT) * 10000 + abs((prev * 100)::HUGEINT)) // (2 * abs((prev * 100)::HUGEINT))) / 100 END AS invested_growth_pct
FROM l
