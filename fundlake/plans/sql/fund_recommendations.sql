-- Reference result of fund_recommendations over the raw tables, for tests.
WITH prof AS (
    SELECT investor_id, {'age_group': age_group, 'income': annual_income_lakh} AS p
    FROM clean_investor_transactions
    QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY transaction_date DESC, received_at DESC,
        age_group DESC NULLS LAST, annual_income_lakh DESC NULLS LAST) = 1
), seg AS (
    SELECT investor_id, p.age_group AS age_group,
        CASE WHEN p.income < 5 THEN 'Low (<5L)' WHEN p.income < 15 THEN 'Middle (5-15L)'
             WHEN p.income < 30 THEN 'Upper-Middle (15-30L)' ELSE 'High (30L+)' END AS income_segment
    FROM prof
), held AS (SELECT DISTINCT investor_id, amfi_code FROM clean_investor_transactions),
pop AS (
    SELECT s.age_group, s.income_segment, h.amfi_code, count(*) AS holders
    FROM held h JOIN seg s ON s.investor_id = h.investor_id
    WHERE h.amfi_code IN (SELECT amfi_code FROM clean_fund_master)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY age_group, income_segment ORDER BY holders DESC, amfi_code) AS r FROM pop
), cand AS (
    SELECT s.investor_id, r.amfi_code, r.holders, s.age_group, s.income_segment,
        row_number() OVER (PARTITION BY s.investor_id ORDER BY r.r) AS recommendation_rank
    FROM seg s JOIN ranked r ON r.age_group IS NOT DISTINCT FROM s.age_group AND r.income_segment = s.income_segment
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.investor_id = s.investor_id AND h.amfi_code = r.amfi_code)
)
SELECT c.investor_id, c.recommendation_rank, c.amfi_code, f.scheme_name, c.holders AS segment_holders, c.age_group,
    c.income_segment
FROM cand c LEFT JOIN clean_fund_master f ON f.amfi_code = c.amfi_code
WHERE c.recommendation_rank <= 5
