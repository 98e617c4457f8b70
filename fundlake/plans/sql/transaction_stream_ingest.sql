-- Reference result of transaction_stream_ingest over the raw tables, for tests.
SELECT * FROM clean_investor_transactions
