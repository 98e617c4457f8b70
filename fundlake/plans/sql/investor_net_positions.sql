-- Reference result of investor_net_positions over the raw tables, for tests.
SELECT investor_id, amfi_code,
    coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0) AS invested_inr,
    coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS redeemed_inr,
    coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0)
        - coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS net_inr,
    count(*) AS transactions, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM clean_investor_transactions GROUP BY investor_id, amfi_code
