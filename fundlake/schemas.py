"""Declared schemas of the landed (raw) tables and of the clean tables.

Raw tables keep dates as text because landed files mix formats and junk;
the cleaners parse them. Clean schemas are the typed contracts downstream
queries rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec) if hasattr(T.StructType, "fromDDL") else T._parse_datatype_string(spec)


RAW_DDL = {
    "fund_master": (
        "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING, sub_category STRING, "
        "plan STRING, launch_date STRING, benchmark STRING, expense_ratio_pct DECIMAL(5,2), "
        "exit_load_pct DECIMAL(5,2), min_sip_amount INT, min_lumpsum_amount INT, fund_manager STRING, "
        "risk_category STRING, sebi_category_code STRING, line_no BIGINT"
    ),
    "scheme_performance": (
        "amfi_code BIGINT, scheme_name STRING, fund_house STRING, category STRING, plan STRING, "
        "return_1yr_pct DECIMAL(8,2), return_3yr_pct DECIMAL(8,2), return_5yr_pct DECIMAL(8,2), "
        "benchmark_3yr_pct DECIMAL(8,2), alpha DECIMAL(8,2), beta DECIMAL(6,4), sharpe_ratio DECIMAL(8,4), "
        "sortino_ratio DECIMAL(8,4), std_dev_ann_pct DECIMAL(8,2), max_drawdown_pct DECIMAL(8,2), "
        "aum_crore DECIMAL(14,2), expense_ratio_pct DECIMAL(5,2), morningstar_rating SMALLINT, risk_grade STRING"
    ),
    "nav_history": "amfi_code BIGINT, date STRING, nav DECIMAL(12,4), line_no BIGINT",
    "nav_feed": "amfi_code BIGINT, payload STRING, fetched_at TIMESTAMP",
    "investor_transactions": (
        "investor_id STRING, transaction_date STRING, amfi_code BIGINT, transaction_type STRING, "
        "amount_inr DECIMAL(14,2), state STRING, city STRING, city_tier STRING, age_group STRING, "
        "gender STRING, annual_income_lakh DECIMAL(10,2), payment_mode STRING, kyc_status STRING, "
        "received_at TIMESTAMP"
    ),
    "portfolio_holdings": (
        "amfi_code BIGINT, stock_symbol STRING, stock_name STRING, sector STRING, weight_pct DECIMAL(6,2), "
        "market_value_cr DECIMAL(14,2), current_price_inr DECIMAL(12,2), portfolio_date STRING, line_no BIGINT"
    ),
    "aum_by_fund_house": (
        "date STRING, fund_house STRING, aum_lakh_crore DECIMAL(10,4), aum_crore DECIMAL(14,2), "
        "num_schemes INT, line_no BIGINT"
    ),
    "monthly_sip_inflows": (
        "month STRING, sip_inflow_crore DECIMAL(12,2), active_sip_accounts_crore DECIMAL(10,4), "
        "new_sip_accounts_lakh DECIMAL(10,4), sip_aum_lakh_crore DECIMAL(10,4), yoy_growth_pct DECIMAL(8,2)"
    ),
    "category_inflows": "month STRING, category STRING, net_inflow_crore DECIMAL(12,2)",
    "industry_folio_count": (
        "month STRING, total_folios_crore DECIMAL(8,4), equity_folios_crore DECIMAL(8,4), "
        "debt_folios_crore DECIMAL(8,4), hybrid_folios_crore DECIMAL(8,4), others_folios_crore DECIMAL(8,4)"
    ),
    "benchmark_indices": "date STRING, index_name STRING, close_value DECIMAL(12,4), line_no BIGINT",
    "fund_code_changes": "old_amfi_code BIGINT, new_amfi_code BIGINT, changed_at TIMESTAMP",
}

CLEAN_DDL = {
    "fund_master": (
        "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING, sub_category STRING, "
        "plan STRING, launch_date DATE, benchmark STRING, expense_ratio_pct DECIMAL(5,2), "
        "exit_load_pct DECIMAL(5,2), min_sip_amount INT, min_lumpsum_amount INT, fund_manager STRING, "
        "risk_category STRING, sebi_category_code STRING"
    ),
    "scheme_performance": RAW_DDL["scheme_performance"],
    "nav_history": "amfi_code BIGINT, nav_date DATE, nav DECIMAL(12,4)",
    "investor_transactions": (
        "investor_id STRING, transaction_date DATE, amfi_code BIGINT, transaction_type STRING, "
        "amount_inr DECIMAL(14,2), state STRING, city STRING, city_tier STRING, age_group STRING, "
        "gender STRING, annual_income_lakh DECIMAL(10,2), payment_mode STRING, kyc_status STRING, "
        "received_at TIMESTAMP"
    ),
    "portfolio_holdings": (
        "amfi_code BIGINT, stock_symbol STRING, stock_name STRING, sector STRING, weight_pct DECIMAL(6,2), "
        "market_value_cr DECIMAL(14,2), current_price_inr DECIMAL(12,2), portfolio_date DATE"
    ),
    "aum_by_fund_house": (
        "snapshot_date DATE, fund_house STRING, aum_lakh_crore DECIMAL(10,4), aum_crore DECIMAL(14,2), num_schemes INT"
    ),
    "monthly_sip_inflows": (
        "month DATE, sip_inflow_crore DECIMAL(12,2), active_sip_accounts_crore DECIMAL(10,4), "
        "new_sip_accounts_lakh DECIMAL(10,4), sip_aum_lakh_crore DECIMAL(10,4), yoy_growth_pct DECIMAL(8,2)"
    ),
    "category_inflows": "month DATE, category STRING, net_inflow_crore DECIMAL(12,2)",
    "industry_folio_count": (
        "month DATE, total_folios_crore DECIMAL(8,4), equity_folios_crore DECIMAL(8,4), "
        "debt_folios_crore DECIMAL(8,4), hybrid_folios_crore DECIMAL(8,4), others_folios_crore DECIMAL(8,4)"
    ),
    "benchmark_indices": "index_date DATE, index_name STRING, close_value DECIMAL(12,4)",
}

# The audit trail record of every cleaning finding.
AUDIT_DDL = (
    "dataset STRING, column STRING, action STRING, details STRING, rows_affected BIGINT, step INT"
)

# The ten datasets of a cleaning run, parent first.
DATASETS = (
    "fund_master",
    "nav_history",
    "aum_by_fund_house",
    "monthly_sip_inflows",
    "category_inflows",
    "industry_folio_count",
    "scheme_performance",
    "investor_transactions",
    "portfolio_holdings",
    "benchmark_indices",
)

# Children that reference fund_master by amfi_code.
FUND_CHILDREN = ("nav_history", "scheme_performance", "investor_transactions", "portfolio_holdings")


def raw_schema(name: str) -> T.StructType:
    return _schema(RAW_DDL[name])


def clean_schema(name: str) -> T.StructType:
    return _schema(CLEAN_DDL[name])


def clean_columns(name: str) -> list[str]:
    return [f.name for f in clean_schema(name).fields]
