-- Reference result of stock_overlap over the raw tables, for tests.
SELECT stock_symbol, stock_name, sector, count(DISTINCT amfi_code) AS fund_count,
    CASE WHEN count(weight_pct) > 0 THEN sign(sum(weight_pct)) * ((2 * abs((sum(weight_pct) * 100)::HUGEINT)
        + count(weight_pct)) // (2 * count(weight_pct))) / 100 END AS avg_weight_pct,
    sum(market_value_cr) AS total_market_value_cr
FROM clean_portfolio_holdings GROUP BY stock_symbol, stock_name, sector
HAVING count(DISTINCT amfi_code) >= 3
