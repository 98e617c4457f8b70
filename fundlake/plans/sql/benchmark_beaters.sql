-- Reference result of benchmark_beaters over the raw tables, for tests.
WITH j AS (
    SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.plan, p.return_1yr_pct, p.return_3yr_pct,
        p.return_5yr_pct, p.benchmark_3yr_pct, p.alpha,
        (CASE WHEN p.return_1yr_pct > p.benchmark_3yr_pct THEN 1 ELSE 0 END)
        + (CASE WHEN p.return_3yr_pct > p.benchmark_3yr_pct THEN 1 ELSE 0 END)
        + (CASE WHEN p.return_5yr_pct > p.benchmark_3yr_pct THEN 1 ELSE 0 END) AS periods_beating_benchmark
    FROM clean_fund_master f JOIN clean_scheme_performance p ON f.amfi_code = p.amfi_code
)
SELECT *, CASE periods_beating_benchmark WHEN 3 THEN 'Consistent Outperformer ✅' WHEN 2 THEN 'Moderate Outperformer'
    WHEN 1 THEN 'Inconsistent' ELSE 'Underperformer ❌' END AS performance_label
FROM j
