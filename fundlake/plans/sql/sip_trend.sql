-- Reference result of sip_trend over the raw tables, for tests.
SELECT strftime(month, '%Y-%m') AS month, sip_inflow_crore, active_sip_accounts_crore, new_sip_accounts_lakh,
    coalesce(round(yoy_growth_pct, 1)::DECIMAL(9,1)::VARCHAR, 'N/A (first year)') AS yoy_growth_pct
FROM clean_monthly_sip_inflows WHERE month IS NOT NULL
