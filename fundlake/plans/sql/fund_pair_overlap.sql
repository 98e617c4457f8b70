-- Reference result of fund_pair_overlap over the raw tables, for tests.
WITH d AS (SELECT max(portfolio_date) AS d FROM clean_portfolio_holdings),
w AS (
    SELECT amfi_code, stock_symbol, max(weight_pct) AS w FROM clean_portfolio_holdings, d
    WHERE portfolio_date = d.d AND weight_pct > 0 GROUP BY 1, 2
)
SELECT a.amfi_code AS amfi_code_a, b.amfi_code AS amfi_code_b, count(*) AS common_stocks,
    sum(least(a.w, b.w)) AS overlap_pct
FROM w a JOIN w b ON a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
GROUP BY 1, 2 HAVING sum(least(a.w, b.w)) >= 25
