-- Reference result of clean_nav_history over the raw tables, for tests.
SELECT * FROM clean_nav_history
