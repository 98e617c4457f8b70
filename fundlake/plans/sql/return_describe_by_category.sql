-- Reference result of return_describe_by_category over the raw tables, for tests.
SELECT category, count(*) AS count, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS min,
    quantile_cont(r, 0.25) AS p25, quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.75) AS p75, max(r) AS max
FROM (SELECT category, return_3yr_pct::DOUBLE AS r FROM clean_scheme_performance
      WHERE return_3yr_pct IS NOT NULL AND category IS NOT NULL)
GROUP BY category
