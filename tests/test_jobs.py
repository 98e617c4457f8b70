"""Every job over the odd landing folder (NULLs, repeated rows and keys): schema and plan checks."""

import pytest

from fundlake.plans.jobs import JOBS
from fundlake.schemas import CLEAN_DDL

TX_COLS = CLEAN_DDL["investor_transactions"]

# Output columns and types of each job.
SCHEMAS = {
    "schemes_per_house": "fund_house string, total_schemes bigint, direct_plans bigint, regular_plans bigint",
    "expense_by_category": "category string, plan string, avg_expense_ratio_pct decimal(5,2), "
    "min_expense_ratio_pct decimal(5,2), max_expense_ratio_pct decimal(5,2), fund_count bigint",
    "expensive_funds": "amfi_code bigint, scheme_name string, fund_house string, sub_category string, plan string, "
    "expense_ratio_pct decimal(5,2)",
    "volume_by_type": "transaction_type string, transaction_count bigint, total_amount_inr decimal(24,2), "
    "avg_ticket_size_inr decimal(18,0), pct_of_total decimal(4,1)",
    "sip_trend": "month string, sip_inflow_crore decimal(12,2), active_sip_accounts_crore decimal(10,4), "
    "new_sip_accounts_lakh decimal(10,4), yoy_growth_pct string",
    "investor_demographics": "age_group string, gender string, unique_investors bigint, total_transactions bigint",
    "top_rated_funds": "amfi_code bigint, scheme_name string, fund_house string, category string, plan string, "
    "morningstar_rating smallint, return_3yr_pct decimal(8,2), sharpe_ratio decimal(8,4)",
    "top_five_year_returns": "amfi_code bigint, scheme_name string, fund_house string, category string, "
    "return_1yr_pct decimal(8,2), return_3yr_pct decimal(8,2), return_5yr_pct decimal(8,2), "
    "benchmark_3yr_pct decimal(8,2), alpha_vs_benchmark decimal(9,2), morningstar_rating smallint",
    "best_sharpe_funds": "amfi_code bigint, scheme_name string, fund_house string, category string, "
    "return_3yr_pct decimal(8,2), std_dev_ann_pct decimal(8,2), sharpe_ratio decimal(8,4), "
    "sortino_ratio decimal(8,4), max_drawdown_pct decimal(8,2), risk_grade string",
    "strong_fund_houses": "fund_house string, schemes_count bigint, avg_3yr_return decimal(10,2), "
    "avg_sharpe_ratio decimal(10,2), min_3yr_return decimal(8,2), max_3yr_return decimal(8,2)",
    "city_tier_flows": "city_tier string, transaction_count bigint, unique_investors bigint, "
    "total_inflow_crore decimal(20,2), avg_ticket_size decimal(18,0), pct_transactions decimal(4,1)",
    "category_inflow_change": "category string, month date, net_inflow_crore decimal(12,2), "
    "mom_change_crore decimal(13,2)",
    "sector_concentration": "scheme_name string, fund_house string, sector string, sector_weight_pct decimal(16,2), "
    "stocks_in_sector bigint",
    "above_average_aum": "amfi_code bigint, scheme_name string, fund_house string, category string, "
    "aum_crore decimal(14,2), category_avg_aum_crore decimal(18,0)",
    "payment_mode_mix": "payment_mode string, transaction_type string, transactions bigint, avg_amount decimal(18,0)",
    "peer_quartile_rank": "amfi_code bigint, scheme_name string, fund_house string, sub_category string, plan string, "
    "return_3yr_pct decimal(8,2), rank_3yr_in_category int, peers_count bigint, quartile_label string",
    "benchmark_beaters": "amfi_code bigint, scheme_name string, fund_house string, category string, plan string, "
    "return_1yr_pct decimal(8,2), return_3yr_pct decimal(8,2), return_5yr_pct decimal(8,2), "
    "benchmark_3yr_pct decimal(8,2), alpha decimal(8,2), periods_beating_benchmark int, performance_label string",
    "nav_moving_averages": "amfi_code bigint, scheme_name string, month date, avg_monthly_nav decimal(12,4), "
    "nav_3m_moving_avg decimal(12,4), nav_12m_moving_avg decimal(12,4)",
    "annual_nav_returns": "amfi_code bigint, scheme_name string, fund_house string, nav_year int, "
    "year_start_nav decimal(12,2), year_end_nav decimal(12,2), annual_return_pct decimal(12,2)",
    "fund_house_market_share": "snapshot_date date, fund_house string, aum_crore decimal(14,2), "
    "market_share_pct decimal(5,2), market_rank int, qoq_aum_change_crore decimal(15,2)",
    "investor_segments": "age_group string, income_segment string, unique_investors bigint, "
    "avg_ticket_size decimal(18,0), sip_pct decimal(4,1), lumpsum_pct decimal(4,1)",
    "fund_fact_sheet": "amfi_code bigint, scheme_name string, fund_house string, category string, "
    "sub_category string, plan string, benchmark string, fund_manager string, launch_date date, "
    "expense_ratio_pct decimal(5,2), exit_load_pct decimal(5,2), risk_category string, return_1yr_pct decimal(8,2), "
    "return_3yr_pct decimal(8,2), return_5yr_pct decimal(8,2), benchmark_3yr_pct decimal(8,2), "
    "alpha_3yr decimal(9,2), beta decimal(6,4), sharpe_ratio decimal(8,4), sortino_ratio decimal(8,4), "
    "max_drawdown_pct decimal(8,2), aum_crore decimal(14,2), morningstar_rating smallint, risk_grade string",
    "state_distribution": "state string, city_tier string, unique_investors bigint, total_transactions bigint, "
    "total_inflow_crore decimal(20,2), avg_ticket_size decimal(18,0)",
    "risk_return_quadrant": "amfi_code bigint, scheme_name string, fund_house string, category string, "
    "risk_x_axis decimal(8,2), return_y_axis decimal(8,2), benchmark_return decimal(8,2), "
    "sharpe_ratio decimal(8,4), quadrant_label string",
    "stock_overlap": "stock_symbol string, stock_name string, sector string, fund_count bigint, "
    "avg_weight_pct decimal(8,2), total_market_value_cr decimal(24,2)",
    "kpi_snapshot": "total_amcs bigint, total_schemes bigint, latest_industry_aum_crore decimal(24,2), "
    "latest_monthly_sip_crore decimal(12,2), total_unique_investors bigint, total_transactions bigint",
    "table_row_counts": "table_name string, row_count bigint",
    "funds_per_category": "category string, total_funds bigint",
    "funds_per_house": "fund_house string, total_funds bigint",
    "top_one_year_returns": CLEAN_DDL["scheme_performance"],
    "nav_feed_flatten": "amfi_code bigint, nav_date date, nav decimal(12,4), fetched_at timestamp",
    "nav_feed_summary": "amfi_code bigint, records bigint, first_date date, last_date date",
    "nav_feed_merge": "amfi_code bigint, nav_date date, nav decimal(12,4)",
    "fund_code_cascade": "old_amfi_code bigint, new_amfi_code bigint, outcome string, child_rows bigint",
    "transaction_stream_ingest": TX_COLS,
    "nav_feed_stream_merge": "amfi_code bigint, nav_date date, nav decimal(12,4)",
    "daily_flow_stream": "transaction_date date, transaction_type string, transactions bigint, amount_inr decimal(24,2)",
    "top_funds_by_aum": "amfi_code bigint, scheme_name string, fund_house string, category string, "
    "aum_crore decimal(14,2)",
    "sip_yoy_growth": "month date, sip_inflow_crore decimal(12,2), prior_year_inflow_crore decimal(12,2), "
    "yoy_growth_pct decimal(10,2), published_yoy_pct decimal(8,2)",
    "monthly_net_flows": "month date, invested_inr decimal(24,2), redeemed_inr decimal(24,2), net_inr decimal(25,2), "
    "transactions bigint, invested_growth_pct decimal(12,2)",
    "expense_histogram": "bucket int, lower decimal(5,2), upper decimal(5,2), funds bigint",
    "fund_name_search": "amfi_code bigint, scheme_name string, similarity double",
    "trailing_returns_from_nav": "amfi_code bigint, as_of date, return_1yr_pct double, return_3yr_pct double, "
    "return_5yr_pct double",
    "nav_risk_metrics": "amfi_code bigint, observations bigint, std_dev_ann_pct double, max_drawdown_pct double",
    "fund_vs_benchmark_annual": "amfi_code bigint, benchmark string, year int, fund_return_pct double, "
    "index_return_pct double, excess_return_pct double",
    "fund_pair_overlap": "amfi_code_a bigint, amfi_code_b bigint, common_stocks bigint, overlap_pct decimal(12,2)",
    "fund_overlap_clusters": "amfi_code bigint, cluster_id bigint, cluster_size bigint",
    "investor_net_positions": "investor_id string, amfi_code bigint, invested_inr decimal(24,2), "
    "redeemed_inr decimal(24,2), net_inr decimal(25,2), transactions bigint, first_date date, last_date date",
    "profile_tables": "table_name string, row_count bigint, column_count int",
    "missing_value_report": "table_name string, column_name string, null_count bigint, null_pct decimal(5,2)",
    "distinct_value_report": "column_name string, value string, distinct_count bigint",
    "value_frequencies": "table_name string, column_name string, value string, frequency bigint",
    "category_summary": "category string, fund_count bigint, avg_expense_ratio decimal(5,2), avg_min_sip int, "
    "avg_min_lumpsum int",
    "first_fund_nav_series": "amfi_code bigint, label string, nav_date date, nav decimal(12,4)",
    "return_describe_by_category": "category string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double",
    "return_box_stats": "category string, q1 double, median double, q3 double, whisker_low double, "
    "whisker_high double, outliers bigint",
    "transaction_quality_audit": "dataset string, column string, action string, rows_affected bigint",
    "nav_quality_audit": "dataset string, column string, action string, rows_affected bigint",
    "cleaning_run_summary": "dataset string, rows_in bigint, rows_out bigint, rows_dropped bigint",
    "basic_clean_datasets": "dataset string, rows_in bigint, rows_out bigint",
    "referential_integrity_report": "child string, orphan_codes bigint, status string",
    "fund_nav_coverage": "amfi_code bigint, scheme_name string",
    "load_contract_quarantine": TX_COLS + ", failed_rules array<string>",
    "load_fund_tables": "table_name string, row_count bigint",
    "income_outlier_bounds": "lower_bound double, upper_bound double, flagged_rows bigint",
    "approx_distinct_investors_by_fund": "amfi_code bigint, approx_investors bigint, transactions bigint",
    "approx_income_percentiles": "p double, income_value double",
    "constrained_warehouse_load": "table_name string, rows_in bigint, rows_loaded bigint, rows_rejected bigint",
    "investor_portfolio_valuation": "investor_id string, amfi_code bigint, invested_inr decimal(24,2), redeemed_inr decimal(24,2), "
    "units decimal(24,4), market_value_inr decimal(32,2), gain_inr decimal(33,2)",
    "realised_gains": "investor_id string, amfi_code bigint, bought_on date, sold_on date, units decimal(24,4), "
    "cost_inr decimal(32,2), proceeds_inr decimal(32,2), gain_inr decimal(33,2), holding_days int",
    "investor_sector_exposure": "investor_id string, sector string, exposure_inr double, share_pct double",
    "published_metrics_check": "amfi_code bigint, metric string, published_pct decimal(8,2), computed_pct double, "
    "difference_pct double, verdict string",
    "scheme_flow_by_category": "month date, category string, invested_inr decimal(24,2), redeemed_inr decimal(24,2), "
    "net_inr decimal(25,2), published_crore decimal(22,2), difference_crore decimal(24,2)",
    "nav_gap_report": "amfi_code bigint, first_nav_date date, last_nav_date date, missing_days bigint, "
    "longest_gap_days bigint, missing_dates array<date>",
    "sip_returns_by_scheme": "amfi_code bigint, instalments bigint, invested_inr double, final_value_inr double, sip_return_pct double",
    "fund_benchmark_beta": "amfi_code bigint, benchmark string, observations bigint, beta double, alpha_ann_pct double, "
    "correlation double, tracking_error_pct double",
    "portfolio_changes": "amfi_code bigint, portfolio_date date, stock_symbol string, previous_weight_pct decimal(6,2), "
    "weight_pct decimal(6,2), change_pct decimal(7,2), action string",
    "sip_cohort_retention": "cohort_month date, months_since int, cohort_investors bigint, active_investors bigint, "
    "retention_pct decimal(4,1)",
    "column_profile": "table_name string, column_name string, position int, data_type string, distinct_count bigint, first_values array<string>",
    "rolling_returns": "amfi_code bigint, holding_years int, periods bigint, worst_pct double, median_pct double, best_pct double, "
    "loss_share_pct double",
    "kyc_redemption_breaches": "investor_id string, transaction_date date, redemptions bigint, redeemed_inr decimal(24,2), excess_inr decimal(25,2)",
    "nav_restatements": "amfi_code bigint, nav_date date, stored_nav decimal(12,4), feed_nav decimal(12,4), fetched_at timestamp, change_pct double",
    "scheme_month_refresh": "amfi_code bigint, month date, transactions bigint, invested_inr decimal(24,2), redeemed_inr decimal(24,2), "
    "month_end_nav decimal(12,4)",
}
SCHEMAS.update({f"clean_{n}": ddl for n, ddl in CLEAN_DDL.items()})


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _parse(spark, ddl):
    from pyspark.sql.types import StructType

    return [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl).fields]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_rows_with_declared_columns(spark, data_dir, name):
    df = JOBS[name](spark, f"{data_dir}/odd")
    rows = df.collect()
    assert rows is not None
    if name in SCHEMAS:
        assert _types(df) == _parse(spark, SCHEMAS[name])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_every_contracted_job_has_a_schema():
    unfixed = {"star_schema_build", "cleaning_audit_log", "fund_recommendations"}
    assert set(JOBS) - set(SCHEMAS) == unfixed
