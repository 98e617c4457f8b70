-- Reference result of expense_by_category over the raw tables, for tests.
SELECT category, plan,
    CASE WHEN count(expense_ratio_pct) > 0 THEN
        sign(sum(expense_ratio_pct)) * ((2 * abs((sum(expense_ratio_pct) * 100)::HUGEINT) + count(expense_ratio_pct))
            // (2 * count(expense_ratio_pct))) / 100 END AS avg_expense_ratio_pct,
    min(expense_ratio_pct) AS min_expense_ratio_pct, max(expense_ratio_pct) AS max_expense_ratio_pct,
    count(*) AS fund_count
FROM clean_fund_master GROUP BY category, plan
