-- Reference result of risk_return_quadrant over the raw tables, for tests.
SELECT amfi_code, scheme_name, fund_house, category, std_dev_ann_pct AS risk_x_axis, return_3yr_pct AS return_y_axis,
    benchmark_3yr_pct AS benchmark_return, sharpe_ratio,
    CASE WHEN coalesce(return_3yr_pct > benchmark_3yr_pct, false) AND coalesce(std_dev_ann_pct < 18, false)
              THEN 'Efficient (High Return, Low Risk)'
         WHEN coalesce(return_3yr_pct > benchmark_3yr_pct, false) THEN 'Outperformer (High Risk)'
         WHEN coalesce(std_dev_ann_pct < 18, false) THEN 'Underperformer (Low Risk)'
         ELSE 'Inefficient (Low Return, High Risk)' END AS quadrant_label
FROM clean_scheme_performance
