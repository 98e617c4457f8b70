-- Reference result of kpi_snapshot over the raw tables, for tests.
SELECT (SELECT count(DISTINCT fund_house) FROM clean_fund_master) AS total_amcs,
    (SELECT count(*) FROM clean_fund_master) AS total_schemes,
    (SELECT arg_max(t, snapshot_date) FROM (SELECT snapshot_date, sum(aum_crore) AS t FROM clean_aum_by_fund_house
        WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date)) AS latest_industry_aum_crore,
    (SELECT sip_inflow_crore FROM clean_monthly_sip_inflows WHERE month IS NOT NULL
        ORDER BY month DESC, sip_inflow_crore DESC LIMIT 1) AS latest_monthly_sip_crore,
    (SELECT count(DISTINCT investor_id) FROM clean_investor_transactions) AS total_unique_investors,
    (SELECT count(*) FROM clean_investor_transactions) AS total_transactions
