-- Reference result of above_average_aum over the raw tables, for tests.
SELECT p.amfi_code, p.scheme_name, p.fund_house, p.category, p.aum_crore,
    sign(m.s) * ((2 * abs((m.s * 100)::HUGEINT) + m.n * 100) // (2 * m.n * 100)) AS category_avg_aum_crore
FROM clean_scheme_performance p
JOIN (SELECT category, sum(aum_crore) AS s, count(aum_crore) AS n FROM clean_scheme_performance
      WHERE category IS NOT NULL AND aum_crore IS NOT NULL GROUP BY category) m ON p.category = m.category
WHERE p.aum_crore IS NOT NULL AND p.aum_crore * m.n > m.s
