-- Reference result of expense_histogram over the raw tables, for tests.
WITH b AS (
    SELECT CASE WHEN expense_ratio_pct < 0 THEN 0 WHEN expense_ratio_pct > 2.5 THEN 11 WHEN expense_ratio_pct = 2.5 THEN 10
                ELSE (expense_ratio_pct * 100)::INT // 25 + 1 END AS bucket
    FROM clean_fund_master WHERE expense_ratio_pct IS NOT NULL
), c AS (SELECT bucket, count(*) AS funds FROM b GROUP BY bucket),
a AS (
    SELECT r.bucket, coalesce(c.funds, 0) AS funds FROM (SELECT (range + 1)::INT AS bucket FROM range(10)) r
    LEFT JOIN c ON c.bucket = r.bucket
    UNION ALL SELECT bucket, funds FROM c WHERE bucket IN (0, 11)
)
SELECT bucket,
    CASE WHEN bucket = 0 THEN NULL WHEN bucket = 11 THEN 2.50 ELSE (bucket - 1) * 0.25 END AS lower,
    CASE WHEN bucket = 0 THEN 0.00 WHEN bucket = 11 THEN NULL ELSE bucket * 0.25 END AS upper,
    funds
FROM a
