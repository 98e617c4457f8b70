-- Reference result of clean_benchmark_indices over the raw tables, for tests.
SELECT * FROM clean_benchmark_indices
