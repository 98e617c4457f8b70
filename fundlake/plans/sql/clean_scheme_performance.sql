-- Reference result of clean_scheme_performance over the raw tables, for tests.
SELECT * FROM clean_scheme_performance
