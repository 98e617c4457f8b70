-- Reference result of portfolio_changes over the raw tables, for tests.
WITH w AS (
    SELECT amfi_code, portfolio_date AS d, stock_symbol AS s, max(weight_pct) AS weight
    FROM clean_portfolio_holdings WHERE portfolio_date IS NOT NULL AND weight_pct > 0 GROUP BY ALL
),
dates AS (
    SELECT amfi_code, d, lag(d) OVER (PARTITION BY amfi_code ORDER BY d) AS before FROM (SELECT DISTINCT amfi_code, d FROM w)
),
now AS (SELECT w.* FROM w JOIN dates USING (amfi_code, d) WHERE before IS NOT NULL),
earlier AS (SELECT dates.amfi_code, dates.d, w.s, w.weight FROM w JOIN dates ON dates.amfi_code = w.amfi_code AND dates.before = w.d),
b AS (
    SELECT amfi_code, d, s, coalesce(earlier.weight, 0) AS o, coalesce(now.weight, 0) AS n FROM now FULL JOIN earlier USING (amfi_code, d, s)
)
SELECT amfi_code, d AS portfolio_date, s AS stock_symbol, o AS previous_weight_pct, n AS weight_pct, n - o AS change_pct,
    CASE WHEN o = 0 THEN 'entered' WHEN n = 0 THEN 'exited' WHEN n > o THEN 'increased' WHEN n < o THEN 'reduced' ELSE 'unchanged' END AS action
FROM b
