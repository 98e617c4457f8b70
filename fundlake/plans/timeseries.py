"""Time-series reports: NAV, index and industry series.

Per-scheme series windows are partitioned by scheme: after cleaning a scheme
has at most one NAV per calendar day, so a window partition is bounded by the
length of the calendar, whatever the table size. Monthly and yearly figures
are aggregated first, so windows run over the small aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numeric import exact_mean, round_to, share_pct

TRADING_DAYS_PER_YEAR = 252
FIRST_YEAR_TEXT = "N/A (first year)"


def sip_trend(sip: DataFrame) -> DataFrame:
    """Monthly SIP series with the published growth as one-decimal text."""
    growth = F.round(F.col("yoy_growth_pct"), 1).cast("decimal(9,1)").cast("string")
    return (
        sip.where(F.col("month").isNotNull())
        .select(
            F.date_format("month", "yyyy-MM").alias("month"),
            "sip_inflow_crore",
            "active_sip_accounts_crore",
            "new_sip_accounts_lakh",
            F.coalesce(growth, F.lit(FIRST_YEAR_TEXT)).alias("yoy_growth_pct"),
        )
        .orderBy("month")
    )


def category_inflow_change(inflows: DataFrame) -> DataFrame:
    """Change of net inflow against the category's previous month present.

    A row whose month did not parse sorts after the real months, so it never
    becomes a real month's predecessor.
    """
    prev = F.lag("net_inflow_crore").over(Window.partitionBy("category").orderBy(F.asc_nulls_last("month")))
    return inflows.select(
        "category",
        "month",
        "net_inflow_crore",
        (F.col("net_inflow_crore") - prev).cast("decimal(13,2)").alias("mom_change_crore"),
    ).orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("month"))


def _window_mean(c: str, w: Window):
    return F.try_divide(F.sum(c).over(w), F.count(c).over(w).cast("decimal(20,0)"))


def nav_moving_averages(nav: DataFrame, fm: DataFrame) -> DataFrame:
    """Monthly mean NAV with 3- and 12-row moving means of the rounded monthly values."""
    monthly = nav.groupBy("amfi_code", F.trunc("nav_date", "month").alias("month")).agg(
        round_to(exact_mean(F.col("nav")), 4, 12).alias("avg_monthly_nav")
    )
    w = Window.partitionBy("amfi_code").orderBy("month")
    return monthly.join(fm.select("amfi_code", "scheme_name"), "amfi_code", "inner").select(
        "amfi_code",
        "scheme_name",
        "month",
        "avg_monthly_nav",
        round_to(_window_mean("avg_monthly_nav", w.rowsBetween(-2, 0)), 4, 12).alias("nav_3m_moving_avg"),
        round_to(_window_mean("avg_monthly_nav", w.rowsBetween(-11, 0)), 4, 12).alias("nav_12m_moving_avg"),
    )


def yearly_endpoints(series: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Per (key, calendar year): value on the earliest and on the latest date of the year."""
    return series.groupBy(key, F.year(date).alias("year")).agg(
        F.min_by(value, date).alias("start_value"),
        F.max_by(value, date).alias("end_value"),
    )


def annual_nav_returns(nav: DataFrame, fm: DataFrame) -> DataFrame:
    """Calendar-year return from the first and last NAV within each year."""
    years = yearly_endpoints(nav, "amfi_code", "nav_date", "nav")
    change = F.try_divide(F.col("end_value") - F.col("start_value"), F.col("start_value")) * F.lit(100)
    return (
        years.join(fm.select("amfi_code", "scheme_name", "fund_house"), "amfi_code", "inner")
        .select(
            "amfi_code",
            "scheme_name",
            "fund_house",
            F.col("year").cast("int").alias("nav_year"),
            round_to(F.col("start_value"), 2, 12).alias("year_start_nav"),
            round_to(F.col("end_value"), 2, 12).alias("year_end_nav"),
            round_to(change, 2, 12).alias("annual_return_pct"),
        )
    )


def fund_house_market_share(aum: DataFrame) -> DataFrame:
    """Share of industry AUM per snapshot, rank, and change since the house's previous snapshot."""
    snap = Window.partitionBy("snapshot_date")
    house = Window.partitionBy("fund_house").orderBy("snapshot_date")
    total = F.sum("aum_crore").over(snap)
    return (
        aum.where(F.col("snapshot_date").isNotNull())
        .select(
            "snapshot_date",
            "fund_house",
            "aum_crore",
            share_pct(F.col("aum_crore"), total, 2, 5).alias("market_share_pct"),
            F.rank().over(snap.orderBy(F.desc("aum_crore"))).cast("int").alias("market_rank"),
            (F.col("aum_crore") - F.lag("aum_crore").over(house)).cast("decimal(15,2)").alias("qoq_aum_change_crore"),
        )
        .orderBy("snapshot_date", "market_rank", "fund_house")
    )


def sip_yoy_growth(sip: DataFrame) -> DataFrame:
    """Year-on-year growth recomputed from the series, beside the published figure."""
    months = sip.where(F.col("month").isNotNull()).select("month", "sip_inflow_crore", "yoy_growth_pct")
    prior = months.select(
        F.add_months("month", 12).alias("month"), F.col("sip_inflow_crore").alias("prior_year_inflow_crore")
    )
    ratio = F.try_divide(F.col("sip_inflow_crore"), F.col("prior_year_inflow_crore"))
    return (
        months.join(prior, "month", "left")
        .select(
            "month",
            "sip_inflow_crore",
            "prior_year_inflow_crore",
            F.round((ratio - F.lit(1)) * F.lit(100), 2).cast("decimal(10,2)").alias("yoy_growth_pct"),
            F.col("yoy_growth_pct").alias("published_yoy_pct"),
        )
        .orderBy("month")
    )


def trailing_returns_from_nav(nav: DataFrame, horizons: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """1, 3 and 5-year trailing returns per scheme from its NAV history (3 and 5 annualised).

    The base of horizon h is the NAV on the latest date on or before the
    scheme's last date minus h calendar years. One aggregation finds each
    scheme's last date; a second pass over the NAV rows, joined to that
    per-scheme row, picks the bases with conditional ``max_by``.
    """
    last = nav.groupBy("amfi_code").agg(
        F.max("nav_date").alias("as_of"), F.max_by("nav", "nav_date").alias("last_nav")
    )
    targets = last.select(
        "amfi_code", "as_of", "last_nav", *[F.add_months("as_of", -12 * h).alias(f"target_{h}") for h in horizons]
    )
    bases = (
        nav.join(targets, "amfi_code")
        .groupBy("amfi_code", "as_of", "last_nav")
        .agg(
            *[
                F.max_by("nav", F.when(F.col("nav_date") <= F.col(f"target_{h}"), F.col("nav_date"))).alias(f"base_{h}")
                for h in horizons
            ]
        )
    )
    cols = []
    for h in horizons:
        growth = F.col("last_nav").cast("double") / F.col(f"base_{h}").cast("double")
        ret = (growth - 1) * 100 if h == 1 else (F.pow(growth, 1.0 / h) - 1) * 100
        cols.append(ret.alias(f"return_{h}yr_pct"))
    return bases.select("amfi_code", "as_of", *cols)


def nav_risk_metrics(nav: DataFrame) -> DataFrame:
    """Annualised volatility of daily returns and maximum drawdown per scheme."""
    w = Window.partitionBy("amfi_code").orderBy("nav_date")
    daily = nav.select(
        "amfi_code",
        (F.col("nav").cast("double") / F.lag("nav").over(w).cast("double") - 1).alias("r"),
        (
            F.col("nav").cast("double")
            / F.max("nav").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
            - 1
        ).alias("dd"),
    )
    return daily.groupBy("amfi_code").agg(
        F.count("r").alias("observations"),
        (F.stddev_samp("r") * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)) * 100).alias("std_dev_ann_pct"),
        (F.min("dd") * 100).alias("max_drawdown_pct"),
    )


def fund_vs_benchmark_annual(fm: DataFrame, nav: DataFrame, indices: DataFrame) -> DataFrame:
    """Per scheme and year: NAV return against the calendar-year return of its benchmark index."""
    fund_years = yearly_endpoints(nav, "amfi_code", "nav_date", "nav")
    index_years = yearly_endpoints(
        indices.where(F.col("close_value") > 0), "index_name", "index_date", "close_value"
    ).select(
        F.col("index_name").alias("benchmark"),
        "year",
        (F.col("end_value").cast("double") / F.col("start_value").cast("double") - 1).alias("index_return_pct"),
    )
    index_years = index_years.withColumn("index_return_pct", F.col("index_return_pct") * 100)
    schemes = fm.select("amfi_code", "benchmark").where(F.col("benchmark").isNotNull())
    fund_return = (F.col("end_value").cast("double") / F.col("start_value").cast("double") - 1) * 100
    return (
        fund_years.join(schemes, "amfi_code")
        .join(index_years, ["benchmark", "year"])
        .select(
            "amfi_code",
            "benchmark",
            F.col("year").cast("int").alias("year"),
            fund_return.alias("fund_return_pct"),
            "index_return_pct",
            (fund_return - F.col("index_return_pct")).alias("excess_return_pct"),
        )
    )


def first_fund_nav_series(fm_raw: DataFrame, fm: DataFrame, nav: DataFrame, n: int = 3) -> DataFrame:
    """Date-ordered NAV of the first ``n`` registered schemes (by landing order), labelled for charts."""
    first = (
        fm_raw.groupBy("amfi_code")
        .agg(F.min("line_no").alias("first_line"))
        .orderBy("first_line")
        .limit(n)
        .select("amfi_code")
    )
    labels = fm.select("amfi_code", F.substring("scheme_name", 1, 30).alias("label"))
    return (
        nav.join(first, "amfi_code", "left_semi")
        .join(labels, "amfi_code", "left")
        .select("amfi_code", "label", "nav_date", "nav")
        .orderBy("amfi_code", "nav_date")
    )
