-- Reference result of sector_concentration over the raw tables, for tests.
SELECT f.scheme_name, f.fund_house, h.sector, sum(h.weight_pct) AS sector_weight_pct,
    count(h.stock_symbol) AS stocks_in_sector
FROM clean_portfolio_holdings h JOIN clean_fund_master f ON h.amfi_code = f.amfi_code
GROUP BY f.scheme_name, f.fund_house, h.sector
