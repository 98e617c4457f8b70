-- Reference result of load_contract_quarantine over the raw tables, for tests.
WITH r AS (
    SELECT t.*, list_sort(list_filter([
        CASE WHEN investor_id IS NULL THEN 'not_null_investor_id' END,
        CASE WHEN transaction_date IS NULL THEN 'not_null_transaction_date' END,
        CASE WHEN amfi_code IS NULL THEN 'not_null_amfi_code' END,
        CASE WHEN transaction_type IS NULL THEN 'not_null_transaction_type' END,
        CASE WHEN amount_inr IS NULL THEN 'not_null_amount_inr' END,
        CASE WHEN transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption', 'Switch') THEN 'type_enum' END,
        CASE WHEN amount_inr <= 0 THEN 'amount_positive' END,
        CASE WHEN city_tier NOT IN ('T30', 'B30') THEN 'tier_enum' END,
        CASE WHEN gender NOT IN ('Male', 'Female', 'Other') THEN 'gender_enum' END,
        CASE WHEN kyc_status NOT IN ('Verified', 'Pending') THEN 'kyc_enum' END,
        CASE WHEN annual_income_lakh < 0 THEN 'income_non_negative' END,
        CASE WHEN length(investor_id) > 20 THEN 'investor_id_length' END,
        CASE WHEN amfi_code IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM clean_fund_master f WHERE f.amfi_code = t.amfi_code) THEN 'fund_exists' END
    ], lambda x: x IS NOT NULL)) AS failed_rules
    FROM clean_investor_transactions t
)
SELECT * FROM r WHERE len(failed_rules) > 0
