-- Reference result of strong_fund_houses over the raw tables, for tests.
SELECT f.fund_house, count(*) AS schemes_count,
    sign(sum(p.return_3yr_pct)) * ((2 * abs((sum(p.return_3yr_pct) * 100)::HUGEINT) + count(p.return_3yr_pct))
        // (2 * count(p.return_3yr_pct))) / 100 AS avg_3yr_return,
    CASE WHEN count(p.sharpe_ratio) > 0 THEN sign(sum(p.sharpe_ratio)) * ((2 * abs((sum(p.sharpe_ratio) * 10000)::HUGEINT)
        + count(p.sharpe_ratio) * 100) // (2 * count(p.sharpe_ratio) * 100)) / 100 END AS avg_sharpe_ratio,
    min(p.return_3yr_pct) AS min_3yr_return, max(p.return_3yr_pct) AS max_3yr_return
FROM clean_fund_master f JOIN clean_scheme_performance p ON f.amfi_code = p.amfi_code
GROUP BY f.fund_house
HAVING sum(p.return_3yr_pct) > 12 * count(p.return_3yr_pct)
