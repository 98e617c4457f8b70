-- Reference result of category_inflow_change over the raw tables, for tests.
SELECT category, month, net_inflow_crore,
    net_inflow_crore - lag(net_inflow_crore) OVER (PARTITION BY category ORDER BY month) AS mom_change_crore
FROM clean_category_inflows
