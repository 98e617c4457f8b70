-- Reference result of nav_gap_report over the raw tables, for tests.
WITH n AS (SELECT * FROM clean_nav_history WHERE nav_date <= DATE '2025-12-31'),
spans AS (SELECT amfi_code, min(nav_date) AS a, max(nav_date) AS b FROM n GROUP BY 1),
business AS (
    SELECT s.amfi_code, s.d, n.nav IS NULL AS missing, row_number() OVER (PARTITION BY s.amfi_code ORDER BY s.d) AS i
    FROM (SELECT amfi_code, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS d FROM spans) s
    LEFT JOIN n ON n.amfi_code = s.amfi_code AND n.nav_date = s.d WHERE isodow(s.d) < 6
),
runs AS (
    SELECT amfi_code, d, i - row_number() OVER (PARTITION BY amfi_code ORDER BY d) AS run FROM business WHERE missing
),
sizes AS (SELECT amfi_code, run, count(*) AS size, list(d ORDER BY d) AS dates FROM runs GROUP BY ALL),
gaps AS (SELECT amfi_code, sum(size) AS missing, max(size) AS longest, flatten(list(dates ORDER BY dates)) AS dates FROM sizes GROUP BY 1)
SELECT amfi_code, a AS first_nav_date, b AS last_nav_date, coalesce(missing, 0) AS missing_days, coalesce(longest, 0) AS longest_gap_days,
    coalesce(dates, []) AS missing_dates
FROM spans LEFT JOIN gaps USING (amfi_code)
