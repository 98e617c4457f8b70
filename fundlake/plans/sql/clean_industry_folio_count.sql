-- Reference result of clean_industry_folio_count over the raw tables, for tests.
SELECT * FROM clean_industry_folio_count
