-- Reference result of clean_investor_transactions over the raw tables, for tests.
SELECT * FROM clean_investor_transactions
