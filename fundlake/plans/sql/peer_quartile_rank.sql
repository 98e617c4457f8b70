-- Reference result of peer_quartile_rank over the raw tables, for tests.
WITH ranked AS (
    SELECT f.amfi_code, f.scheme_name, f.fund_house, f.sub_category, f.plan, p.return_3yr_pct,
        rank() OVER (PARTITION BY f.sub_category, f.plan ORDER BY p.return_3yr_pct DESC NULLS FIRST) AS r,
        count(*) OVER (PARTITION BY f.sub_category, f.plan) AS n
    FROM clean_fund_master f JOIN clean_scheme_performance p ON f.amfi_code = p.amfi_code
)
SELECT amfi_code, scheme_name, fund_house, sub_category, plan, return_3yr_pct, r AS rank_3yr_in_category,
    n AS peers_count,
    CASE WHEN r = 1 THEN '🥇 Category Topper'
         WHEN r <= (n + 3) // 4 THEN '🟢 Top Quartile'
         WHEN r <= (n + 1) // 2 THEN '🟡 Second Quartile'
         WHEN r <= (3 * n + 3) // 4 THEN '🟠 Third Quartile'
         ELSE '🔴 Bottom Quartile' END AS quartile_label
FROM ranked
