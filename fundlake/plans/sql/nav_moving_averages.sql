-- Reference result of nav_moving_averages over the raw tables, for tests.
WITH monthly AS (
    SELECT amfi_code, date_trunc('month', nav_date)::DATE AS month,
        sign(sum(nav)) * ((2 * abs((sum(nav) * 10000)::HUGEINT) + count(*)) // (2 * count(*))) AS q
    FROM clean_nav_history GROUP BY amfi_code, date_trunc('month', nav_date)
), win AS (
    SELECT amfi_code, month, q,
        sum(q) OVER (PARTITION BY amfi_code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        count(*) OVER (PARTITION BY amfi_code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
        sum(q) OVER (PARTITION BY amfi_code ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
        count(*) OVER (PARTITION BY amfi_code ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS n12
    FROM monthly
)
SELECT w.amfi_code, f.scheme_name, w.month, w.q / 10000 AS avg_monthly_nav,
    (sign(s3) * ((2 * abs(s3) + n3) // (2 * n3))) / 10000 AS nav_3m_moving_avg,
    (sign(s12) * ((2 * abs(s12) + n12) // (2 * n12))) / 10000 AS nav_12m_moving_avg
FROM win w JOIN clean_fund_master f ON w.amfi_code = f.amfi_code
