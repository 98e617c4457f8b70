-- Reference result of scheme_flow_by_category over the raw tables, for tests.
WITH flows AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, sub_category AS category,
        coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0) AS invested,
        coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS redeemed
    FROM clean_investor_transactions JOIN clean_fund_master USING (amfi_code) GROUP BY ALL
),
published AS (SELECT month, category, sum(net_inflow_crore) AS p FROM clean_category_inflows WHERE month IS NOT NULL GROUP BY ALL)
SELECT coalesce(f.month, p.month) AS month, coalesce(f.category, p.category) AS category, coalesce(invested, 0) AS invested_inr,
    coalesce(redeemed, 0) AS redeemed_inr, coalesce(invested - redeemed, 0) AS net_inr, p AS published_crore,
    round(coalesce(invested - redeemed, 0)::DECIMAL(25,2) * 0.0000001::DECIMAL(7,7) - p, 2) AS difference_crore
FROM flows f FULL JOIN published p ON f.month IS NOT DISTINCT FROM p.month AND f.category IS NOT DISTINCT FROM p.category
