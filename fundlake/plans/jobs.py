"""Runnable jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

A job reads the raw tables it needs, cleans them with the dataset cleaners
and applies one report. Reports are lazy; the caller decides the sink. Jobs
that write tables of their own do so in the folder ``out`` where they take one,
else in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import profiling
from fundlake.operators import validation
from fundlake.operators.audit import union_all
from fundlake.plans import funds, investors, kpis, pipeline, portfolio, recommend, returns, scheme_months, timeseries, valuation, warehouse
from fundlake.plans.catalog import Landing
from fundlake.plans.cleaners import income_bounds
from fundlake.schemas import DATASETS, FUND_CHILDREN
from fundlake.session import scratch_path
from fundlake.sources import nav_feed
from fundlake.streaming import ingest

FM, SP, TX = "fund_master", "scheme_performance", "investor_transactions"
NAV, PH, AUM = "nav_history", "portfolio_holdings", "aum_by_fund_house"
SIP, CI, BI = "monthly_sip_inflows", "category_inflows", "benchmark_indices"

# Register columns whose values and cardinality are profiled.
REGISTER_DESCRIPTIVE = ("fund_house", "category", "sub_category", "risk_category")


# --- cleaning outputs -----------------------------------------------------------------------------


def clean_table(name: str):
    def job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
        return pipeline.clean_dataset(spark, root, name, out or _run_folder(spark, f"clean-{name}"))

    job.__name__ = f"clean_{name}"
    job.__doc__ = f"Clean {name} into the folder ``out`` with its audit trail beside it; the stored table."
    return job


clean_fund_master = clean_table(FM)
clean_nav_history = clean_table(NAV)
clean_aum_by_fund_house = clean_table(AUM)
clean_monthly_sip_inflows = clean_table(SIP)
clean_category_inflows = clean_table(CI)
clean_industry_folio_count = clean_table("industry_folio_count")
clean_scheme_performance = clean_table(SP)
clean_investor_transactions = clean_table(TX)
clean_portfolio_holdings = clean_table(PH)
clean_benchmark_indices = clean_table(BI)


def _audit_counts(name: str, spark: SparkSession, root: str) -> DataFrame:
    audit = Landing(spark, root).cleaned(name).audit
    return audit.orderBy("step").select("dataset", "column", "action", "rows_affected")


def transaction_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the transaction cleaner, counted in its step order."""
    return _audit_counts(TX, spark, root)


def nav_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the NAV cleaner, counted in its step order."""
    return _audit_counts(NAV, spark, root)


def income_outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    """1st / 99th income percentiles of kept transactions and rows outside them."""
    return income_bounds(Landing(spark, root).clean(TX))


# --- register and performance ---------------------------------------------------------------------


def _fm(spark, root):
    return Landing(spark, root).clean(FM)


def _fm_sp(spark, root):
    land = Landing(spark, root)
    return land.clean(FM), land.clean(SP)


def schemes_per_house(spark: SparkSession, root: str) -> DataFrame:
    return funds.schemes_per_house(_fm(spark, root))


def expense_by_category(spark: SparkSession, root: str) -> DataFrame:
    return funds.expense_by_category(_fm(spark, root))


def expensive_funds(spark: SparkSession, root: str) -> DataFrame:
    return funds.expensive_funds(_fm(spark, root))


def top_rated_funds(spark: SparkSession, root: str) -> DataFrame:
    return funds.top_rated_funds(*_fm_sp(spark, root))


def top_five_year_returns(spark: SparkSession, root: str) -> DataFrame:
    return funds.top_five_year_returns(Landing(spark, root).clean(SP))


def best_sharpe_funds(spark: SparkSession, root: str) -> DataFrame:
    return funds.best_sharpe_funds(*_fm_sp(spark, root))


def strong_fund_houses(spark: SparkSession, root: str) -> DataFrame:
    return funds.strong_fund_houses(*_fm_sp(spark, root))


def above_average_aum(spark: SparkSession, root: str) -> DataFrame:
    return funds.above_average_aum(Landing(spark, root).clean(SP))


def peer_quartile_rank(spark: SparkSession, root: str) -> DataFrame:
    return funds.peer_quartile_rank(*_fm_sp(spark, root))


def benchmark_beaters(spark: SparkSession, root: str) -> DataFrame:
    return funds.benchmark_beaters(*_fm_sp(spark, root))


def fund_fact_sheet(spark: SparkSession, root: str) -> DataFrame:
    return funds.fund_fact_sheet(*_fm_sp(spark, root))


def risk_return_quadrant(spark: SparkSession, root: str) -> DataFrame:
    return funds.risk_return_quadrant(Landing(spark, root).clean(SP))


def funds_per_category(spark: SparkSession, root: str) -> DataFrame:
    return funds.funds_per_category(_fm(spark, root))


def funds_per_house(spark: SparkSession, root: str) -> DataFrame:
    return funds.funds_per_house(_fm(spark, root))


def top_one_year_returns(spark: SparkSession, root: str) -> DataFrame:
    return funds.top_one_year_returns(Landing(spark, root).clean(SP))


def top_funds_by_aum(spark: SparkSession, root: str) -> DataFrame:
    return funds.top_funds_by_aum(Landing(spark, root).clean(SP))


def expense_histogram(spark: SparkSession, root: str) -> DataFrame:
    return funds.expense_histogram(_fm(spark, root))


def fund_name_search(spark: SparkSession, root: str, q: str = "large cap fund direct growth", threshold: float = 0.3):
    return funds.fund_name_search(_fm(spark, root), q, threshold)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return funds.category_summary(_fm(spark, root))


# --- transactions ---------------------------------------------------------------------------------


def _tx(spark, root):
    return Landing(spark, root).clean(TX)


def volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    return investors.volume_by_type(_tx(spark, root))


def investor_demographics(spark: SparkSession, root: str) -> DataFrame:
    return investors.investor_demographics(_tx(spark, root))


def city_tier_flows(spark: SparkSession, root: str) -> DataFrame:
    return investors.city_tier_flows(_tx(spark, root))


def payment_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    return investors.payment_mode_mix(_tx(spark, root))


def investor_segments(spark: SparkSession, root: str) -> DataFrame:
    return investors.investor_segments(_tx(spark, root))


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    return investors.state_distribution(_tx(spark, root))


def monthly_net_flows(spark: SparkSession, root: str) -> DataFrame:
    return investors.monthly_net_flows(_tx(spark, root))


def investor_net_positions(spark: SparkSession, root: str) -> DataFrame:
    return investors.investor_net_positions(_tx(spark, root))


def approx_distinct_investors_by_fund(spark: SparkSession, root: str) -> DataFrame:
    return investors.approx_distinct_investors_by_fund(_tx(spark, root))


def approx_income_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return investors.approx_income_percentiles(_tx(spark, root))


def fund_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five schemes per investor, popular in their segment and not yet held."""
    land = Landing(spark, root)
    return recommend.recommend_funds(land.clean(TX), land.clean(FM))


def sip_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return investors.sip_cohort_retention(_tx(spark, root))


def scheme_flow_by_category(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return investors.scheme_flow_by_category(land.clean(TX), land.clean(FM), land.clean(CI))


def kyc_redemption_breaches(spark: SparkSession, root: str) -> DataFrame:
    return investors.kyc_redemption_breaches(_tx(spark, root))


# --- series ---------------------------------------------------------------------------------------


def sip_trend(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sip_trend(Landing(spark, root).clean(SIP))


def sip_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sip_yoy_growth(Landing(spark, root).clean(SIP))


def category_inflow_change(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.category_inflow_change(Landing(spark, root).clean(CI))


def nav_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return timeseries.nav_moving_averages(land.clean(NAV), land.clean(FM))


def annual_nav_returns(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return timeseries.annual_nav_returns(land.clean(NAV), land.clean(FM))


def fund_house_market_share(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.fund_house_market_share(Landing(spark, root).clean(AUM))


def trailing_returns_from_nav(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.trailing_returns_from_nav(Landing(spark, root).clean(NAV))


def nav_risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.nav_risk_metrics(Landing(spark, root).clean(NAV))


def fund_vs_benchmark_annual(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return timeseries.fund_vs_benchmark_annual(land.clean(FM), land.clean(NAV), land.clean(BI))


def sip_returns_by_scheme(spark: SparkSession, root: str) -> DataFrame:
    return returns.sip_returns_by_scheme(Landing(spark, root).clean(NAV))


def nav_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return returns.nav_gap_report(Landing(spark, root).clean(NAV))


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.rolling_returns(Landing(spark, root).clean(NAV))


def fund_benchmark_beta(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return returns.fund_benchmark_beta(land.clean(FM), land.clean(NAV), land.clean(BI))


def published_metrics_check(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    nav = land.clean(NAV)
    return returns.published_metrics_check(land.clean(SP), timeseries.trailing_returns_from_nav(nav), timeseries.nav_risk_metrics(nav))


def first_fund_nav_series(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return timeseries.first_fund_nav_series(land.raw(FM), land.clean(FM), land.clean(NAV))


# --- portfolio ------------------------------------------------------------------------------------


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return portfolio.sector_concentration(land.clean(PH), land.clean(FM))


def stock_overlap(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.stock_overlap(Landing(spark, root).clean(PH))


def fund_pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_pair_overlap(Landing(spark, root).clean(PH))


def fund_overlap_clusters(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.fund_overlap_clusters(Landing(spark, root).clean(PH))


def portfolio_changes(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.portfolio_changes(Landing(spark, root).clean(PH))


# --- holdings of investors ------------------------------------------------------------------------


def _priced_transactions(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Price the transactions into ``out/transactions``; those with a price. The others lie under ``is_priced=false``."""
    land = Landing(spark, root)
    rows = valuation.price_transactions(land.clean(TX), land.clean(NAV)).withColumn("is_priced", F.col("price").isNotNull())
    rows.write.partitionBy("is_priced").parquet(f"{out}/transactions")
    return spark.read.schema(rows.schema).parquet(f"{out}/transactions").where("is_priced").drop("is_priced")


def investor_portfolio_valuation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What every investor's holding in each scheme cost and is worth; transactions without a price stay in ``out``."""
    priced = _priced_transactions(spark, root, out or _run_folder(spark, "valuation"))
    return valuation.investor_positions(priced, Landing(spark, root).clean(NAV))


def realised_gains(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Capital gains of all redeemed units, oldest purchases first; writes ``uncovered_redemptions`` to ``out``."""
    folder = out or _run_folder(spark, "gains")
    matched, uncovered = valuation.matched_units(_priced_transactions(spark, root, folder))
    uncovered.write.parquet(f"{folder}/uncovered_redemptions")
    return valuation.realised_gains(matched)


def investor_sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    return valuation.investor_sector_exposure(investor_portfolio_valuation(spark, root), Landing(spark, root).clean(PH))


# --- dashboard and verification -------------------------------------------------------------------


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return kpis.kpi_snapshot(land.clean(FM), land.clean(AUM), land.clean(SIP), land.clean(TX))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return kpis.table_row_counts({name: land.clean(name) for name in DATASETS})


# --- profiling ------------------------------------------------------------------------------------


def profile_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and columns per dataset; writes their ``column_types`` and ``first_rows`` to ``out``."""
    land = Landing(spark, root)
    tables = {name: land.raw(name) for name in DATASETS}
    folder = out or _run_folder(spark, "profile")
    profiling.table_columns(tables).write.parquet(f"{folder}/column_types")
    profiling.table_heads(tables).write.parquet(f"{folder}/first_rows")
    return profiling.profile_tables(tables)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the landed datasets with its type, cardinality and first values."""
    land = Landing(spark, root)
    return union_all([profiling.column_profile(name, land.raw(name)) for name in DATASETS])


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return profiling.missing_value_report({name: land.raw(name) for name in DATASETS})


def distinct_value_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_value_report(_fm(spark, root), REGISTER_DESCRIPTIVE)


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return (
        profiling.value_counts(FM, land.clean(FM), ("category", "fund_house", "risk_category"))
        .unionByName(profiling.value_counts(TX, land.clean(TX), ("transaction_type",)))
        .orderBy("table_name", "column_name", F.desc("frequency"), "value")
    )


def return_describe_by_category(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_by(Landing(spark, root).clean(SP), "category", "return_3yr_pct")


def return_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats(Landing(spark, root).clean(SP), "category", "return_3yr_pct")


# --- integrity ------------------------------------------------------------------------------------


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan scheme codes per child table of the clean register."""
    land = Landing(spark, root)
    return validation.referential_integrity_report(land.clean(FM), {c: land.clean(c) for c in FUND_CHILDREN})


def fund_nav_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Schemes without any NAV; writes how many codes each table has to ``code_counts`` in ``out``."""
    land = Landing(spark, root)
    fm, nav = land.clean(FM), land.clean(NAV)
    validation.key_coverage_counts(fm, nav).write.parquet(f"{out or _run_folder(spark, 'nav-coverage')}/code_counts")
    return validation.missing_children(fm, nav).select("amfi_code", "scheme_name")


# --- NAV feed -------------------------------------------------------------------------------------


def nav_feed_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Feed documents flattened and stored one folder per scheme (rejects beside them); the stored rows."""
    return pipeline.land_nav_feed(spark, Landing(spark, root).raw("nav_feed"), _run_folder(spark, "nav-feed"))


def nav_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    return nav_feed.feed_summary(nav_feed.flatten_nav_feed(Landing(spark, root).raw("nav_feed")))


def nav_feed_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the clean NAV history, append feed NAVs of keys it lacks; the stored table.

    Rows inserted and skipped are written to ``merge_counts`` in ``out``.
    """
    land = Landing(spark, root)
    folder = out or _run_folder(spark, "nav-merge")
    stored = f"{folder}/nav_history"
    land.clean(NAV).write.parquet(stored)
    counts = pipeline.append_new_navs(spark, nav_feed.flatten_nav_feed(land.raw("nav_feed")), stored)
    counts.write.parquet(f"{folder}/merge_counts")
    return spark.read.parquet(stored)


def nav_restatements(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return nav_feed.nav_restatements(land.clean(NAV), nav_feed.flatten_nav_feed(land.raw("nav_feed")))


# --- batch pipeline -------------------------------------------------------------------------------


def _run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return scratch_path(spark, f"{job}-{uuid.uuid4().hex}")


def cleaning_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clean every dataset of the landing folder into a run folder; rows in and out per dataset."""
    return pipeline.run_cleaning(spark, root, _run_folder(spark, "cleaning-run"))


def cleaning_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail of cleaning every dataset, written as JSON records and a report; the stored records."""
    return pipeline.audit_log(spark, root, _run_folder(spark, "audit"))


def basic_clean_datasets(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.basic_clean(spark, root, _run_folder(spark, "basic-clean"))


def load_fund_tables(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return pipeline.load_tables(spark, {n: land.clean(n) for n in DATASETS}, _run_folder(spark, "load"))


def constrained_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all clean tables under their constraints; rows in, loaded and rejected per table."""
    land = Landing(spark, root)
    return warehouse.load_warehouse(spark, {n: land.clean(n) for n in DATASETS}, _run_folder(spark, "warehouse"))


def load_contract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return pipeline.load_with_quarantine(land.clean(TX), land.clean(FM), _run_folder(spark, "quarantine"))


def fund_code_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every requested code change; the changed tables are written to a run folder."""
    land = Landing(spark, root)
    children = {c: land.clean(c) for c in FUND_CHILDREN}
    outcomes = pipeline.code_change_outcomes(land.raw("fund_code_changes"), land.clean(FM), children)
    pipeline.apply_code_changes(outcomes, land.clean(FM), children, _run_folder(spark, "code-changes"))
    return outcomes


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return pipeline.build_star_schema(spark, {n: land.clean(n) for n in DATASETS}, _run_folder(spark, "star"))


def scheme_month_refresh(
    spark: SparkSession, root: str, out: str | None = None, cutoff: str = "2025-12-01", as_of: str = "2025-12-31"
) -> DataFrame:
    """Flows and month-end NAV per scheme and month: a first run over what came before ``cutoff``, then one over the rest."""
    land, target = Landing(spark, root), f"{out or _run_folder(spark, 'scheme-months')}/scheme_months"
    transactions = land.clean(TX)
    scheme_months.refresh_scheme_months(transactions, land.clean(NAV), target, as_of, received_before=cutoff)
    feed = nav_feed.feed_batch(nav_feed.flatten_nav_feed(land.raw("nav_feed")))
    scheme_months.refresh_scheme_months(transactions, feed, target, as_of)
    return scheme_months.scheme_months(spark, target)


# --- streaming ------------------------------------------------------------------------------------


def transaction_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed transactions through the cleaner into a clean table; the stored rows."""
    run = _run_folder(spark, "tx-stream")
    target = f"{run}/investor_transactions"
    ingest.ingest_transactions(spark, f"{root.rstrip('/')}/{TX}.parquet", target, f"{run}/checkpoint")
    return ingest.read_batches(spark, target)


def nav_feed_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed feed documents into the clean NAV history; the stored NAV table."""
    run = _run_folder(spark, "nav-stream")
    target = f"{run}/nav_history"
    history = Landing(spark, root).clean(NAV)
    ingest.merge_nav_feed_stream(spark, f"{root.rstrip('/')}/nav_feed.parquet", history, target, f"{run}/checkpoint")
    return ingest.read_batches(spark, target)


def daily_flow_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running daily totals per transaction type, maintained by a stateful stream; the final table."""
    run = _run_folder(spark, "daily-flows")
    target = f"{run}/daily_flows"
    ingest.daily_flows_stream(spark, f"{root.rstrip('/')}/{TX}.parquet", target, f"{run}/checkpoint")
    return spark.read.parquet(target)


# Every job by name, for the command line and for callers that pick jobs by name.
JOBS = {
    name: fn
    for name, fn in dict(globals()).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__
    and name not in ("clean_table", "JOBS")
}
JOBS.update({f"clean_{n}": clean_table(n) for n in DATASETS})
