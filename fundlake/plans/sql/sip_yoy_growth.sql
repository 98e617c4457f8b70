-- Reference result of sip_yoy_growth over the raw tables, for tests.
SELECT c.month, c.sip_inflow_crore, p.sip_inflow_crore AS prior_year_inflow_crore,
    CASE WHEN p.sip_inflow_crore IS NOT NULL AND p.sip_inflow_crore <> 0 THEN sign((c.sip_inflow_crore - p.sip_inflow_crore) * p.sip_inflow_crore) * ((2 * abs(((c.sip_inflow_crore - p.sip_inflow_crore) * 100)::HUGEINT) * 10000 + abs((p.sip_inflow_crore * 100)::HUGEINT)) // (2 * abs((p.sip_inflow_crore * 100)::HUGEINT))) / 100 END AS yoy_growth_pct,
    c.yoy_growth_pct AS published_yoy_pct
FROM clean_monthly_sip_inflows c
LEFT JOIN clean_monthly_sip_inflows p ON p.month IS NOT NULL AND (p.month + INTERVAL 12 MONTH)::DATE = c.month
WHERE c.month IS NOT NULL
