-- Reference result of clean_portfolio_holdings over the raw tables, for tests.
SELECT * FROM clean_portfolio_holdings
