-- Reference result of clean_monthly_sip_inflows over the raw tables, for tests.
SELECT * FROM clean_monthly_sip_inflows
