-- Reference result of sip_cohort_retention over the raw tables, for tests.
WITH m AS (
    SELECT DISTINCT investor_id, date_trunc('month', transaction_date)::DATE AS month FROM clean_investor_transactions WHERE transaction_type = 'SIP'
),
c AS (SELECT investor_id, min(month) AS cohort_month FROM m GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_investors FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_investors, count(*) AS active_investors,
    round((2000 * count(*) + cohort_investors) // (2 * cohort_investors) / 10.0, 1) AS retention_pct
FROM m JOIN c USING (investor_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_investors
