-- Reference result of investor_portfolio_valuation over the raw tables, for tests.
WITH priced AS (
    SELECT t.investor_id, t.amfi_code, t.transaction_date, t.transaction_type <> 'Redemption' AS bought, t.amount_inr,
        (SELECT min_by(n.nav, n.nav_date) FROM clean_nav_history n WHERE n.amfi_code = t.amfi_code
            AND n.nav_date BETWEEN t.transaction_date AND t.transaction_date + 7 AND n.nav_date <= DATE '2025-12-31') AS price
    FROM clean_investor_transactions t WHERE t.transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
),
-- Exact half-up division in whole numbers: units in ten-thousandths.
traded AS (
    SELECT *, ((2 * (amount_inr * 100)::HUGEINT * 1000000 + (price * 10000)::HUGEINT) // (2 * (price * 10000)::HUGEINT)) AS u
    FROM priced WHERE price IS NOT NULL
),
positions AS (
    SELECT investor_id, amfi_code, coalesce(sum(amount_inr) FILTER (WHERE bought), 0) AS invested_inr,
        coalesce(sum(amount_inr) FILTER (WHERE NOT bought), 0) AS redeemed_inr,
        (sum(CASE WHEN bought THEN u ELSE -u END))::HUGEINT AS u
    FROM traded GROUP BY ALL
),
latest AS (
    SELECT amfi_code, (max_by(nav, nav_date) * 10000)::HUGEINT AS p FROM clean_nav_history WHERE nav_date <= DATE '2025-12-31' GROUP BY 1
),
valued AS (
    SELECT investor_id, amfi_code, invested_inr, redeemed_inr, u / 10000.0 AS units,
        sign(u) * ((abs(u) * p + 500000) // 1000000) / 100.0 AS market_value_inr
    FROM positions JOIN latest USING (amfi_code)
)
SELECT investor_id, amfi_code, invested_inr, redeemed_inr, units, market_value_inr,
    round(market_value_inr + redeemed_inr::DOUBLE - invested_inr::DOUBLE, 2) AS gain_inr
FROM valued
