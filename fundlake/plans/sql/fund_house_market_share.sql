-- Reference result of fund_house_market_share over the raw tables, for tests.
WITH a AS (
    SELECT snapshot_date, fund_house, aum_crore, sum(aum_crore) OVER (PARTITION BY snapshot_date) AS total
    FROM clean_aum_by_fund_house WHERE snapshot_date IS NOT NULL
)
SELECT snapshot_date, fund_house, aum_crore,
    CASE WHEN total <> 0 THEN sign(aum_crore * total) * ((2 * abs((aum_crore * 100)::HUGEINT) * 10000
        + abs((total * 100)::HUGEINT)) // (2 * abs((total * 100)::HUGEINT))) / 100 END AS market_share_pct,
    rank() OVER (PARTITION BY snapshot_date ORDER BY aum_crore DESC) AS market_rank,
    aum_crore - lag(aum_crore) OVER (PARTITION BY fund_house ORDER BY snapshot_date) AS qoq_aum_change_crore
FROM a
