-- Reference result of fund_overlap_clusters over the raw tables, for tests.
WITH RECURSIVE d AS (SELECT max(portfolio_date) AS d FROM clean_portfolio_holdings),
w AS (
    SELECT amfi_code, stock_symbol, max(weight_pct) AS w FROM clean_portfolio_holdings, d
    WHERE portfolio_date = d.d AND weight_pct > 0 GROUP BY 1, 2
), pairs AS (
    SELECT a.amfi_code AS x, b.amfi_code AS y FROM w a JOIN w b ON a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
    GROUP BY 1, 2 HAVING sum(least(a.w, b.w)) >= 50
), edges AS (SELECT x, y FROM pairs UNION SELECT y, x FROM pairs),
nodes AS (SELECT DISTINCT amfi_code AS id FROM w),
reach(node, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT r.node, e.y FROM reach r JOIN edges e ON e.x = r.other
)
SELECT node AS amfi_code, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY node
