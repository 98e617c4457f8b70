-- Reference result of category_summary over the raw tables, for tests.
WITH s AS (
    SELECT category, count(scheme_name) AS fund_count,
        (sum(expense_ratio_pct) * 100)::HUGEINT AS e_cents, count(expense_ratio_pct) AS e_n,
        sum(min_sip_amount)::HUGEINT AS sip_sum, count(min_sip_amount) AS sip_n,
        sum(min_lumpsum_amount)::HUGEINT AS lump_sum, count(min_lumpsum_amount) AS lump_n
    FROM clean_fund_master WHERE category IS NOT NULL GROUP BY category
)
SELECT category, fund_count, (CASE WHEN e_n > 0 THEN sign(e_cents) * ((abs(e_cents) // e_n) + CASE WHEN 2 * (abs(e_cents) % e_n) > e_n THEN 1 WHEN 2 * (abs(e_cents) % e_n) = e_n THEN (abs(e_cents) // e_n) % 2 ELSE 0 END) END) / 100 AS avg_expense_ratio,
    CASE WHEN sip_n > 0 THEN sign(sip_sum) * ((abs(sip_sum) // sip_n) + CASE WHEN 2 * (abs(sip_sum) % sip_n) > sip_n THEN 1 WHEN 2 * (abs(sip_sum) % sip_n) = sip_n THEN (abs(sip_sum) // sip_n) % 2 ELSE 0 END) END AS avg_min_sip, CASE WHEN lump_n > 0 THEN sign(lump_sum) * ((abs(lump_sum) // lump_n) + CASE WHEN 2 * (abs(lump_sum) % lump_n) > lump_n THEN 1 WHEN 2 * (abs(lump_sum) % lump_n) = lump_n THEN (abs(lump_sum) // lump_n) % 2 ELSE 0 END) END AS avg_min_lumpsum
FROM s
