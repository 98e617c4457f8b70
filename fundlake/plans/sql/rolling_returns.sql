-- Reference result of rolling_returns over the raw tables, for tests.
WITH n AS (SELECT amfi_code, nav_date, nav::DOUBLE AS nav FROM clean_nav_history WHERE nav_date <= DATE '2025-12-31'),
s AS (SELECT *, nav_date - to_years(h) AS start FROM n, (VALUES (1), (3), (5)) y(h)),
r AS (
    SELECT s.amfi_code, h, s.nav < b.nav AS lost, (pow(s.nav / b.nav, 1.0 / h) - 1) * 100 AS r
    FROM s ASOF JOIN n b ON s.amfi_code = b.amfi_code AND s.start >= b.nav_date
)
SELECT amfi_code, h AS holding_years, count(*) AS periods, min(r) AS worst_pct, median(r) AS median_pct, max(r) AS best_pct,
    100.0 * count(*) FILTER (WHERE lost) / count(*) AS loss_share_pct
FROM r GROUP BY ALL
