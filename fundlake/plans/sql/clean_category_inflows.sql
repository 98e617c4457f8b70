-- Reference result of clean_category_inflows over the raw tables, for tests.
SELECT * FROM clean_category_inflows
