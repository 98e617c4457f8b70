"""Return measures and gaps of NAV series, and checks of published figures against them.

A scheme has one clean NAV a day, so windows over one scheme are bounded by the
calendar. NAVs dated after the as-of date are errors and take no part.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.audit import union_all
from fundlake.plans.cleaners import DEFAULT_AS_OF
from fundlake.plans.timeseries import TRADING_DAYS_PER_YEAR

SIP_AMOUNT = 1000
HOLDING_YEARS = (1, 3, 5)
PUBLISHED_METRICS = ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "std_dev_ann_pct", "max_drawdown_pct")
MATCH_TOLERANCE = 0.5

# Newton's steps towards a rate; each doubles the digits once near it.
RATE_STEPS = 60


def until(nav: DataFrame, as_of: dt.date) -> DataFrame:
    return nav.where(F.col("nav_date") <= F.lit(as_of))


def growth_rate(days: Column, multiple: Column) -> Column:
    """The annual rate r at which 1 paid ``days`` ago, for each element of the array, adds up to ``multiple``.

    With x = ln(1 + r) the sum of exp(x * days / 365) rises and is convex in x, so
    Newton's method started above the solution falls to it without overshooting.
    """
    years = F.transform(days, lambda d: d / F.lit(365.0))
    above = F.when(multiple > F.size(days), F.log(multiple) / F.array_max(years)).otherwise(F.lit(0.0))

    def step(x: Column, _: Column) -> Column:
        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope"))
        sums = F.aggregate(
            years, zero, lambda s, y: F.struct((s["sum"] + F.exp(x * y)).alias("sum"), (s["slope"] + y * F.exp(x * y)).alias("slope"))
        )
        return F.transform(F.array(sums), lambda s: x - (s["sum"] - multiple) / s["slope"])[0]

    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(RATE_STEPS)), above, step)) - 1


def sip_returns_by_scheme(nav: DataFrame, as_of: dt.date = DEFAULT_AS_OF, amount: float = SIP_AMOUNT) -> DataFrame:
    """Outcome and annual return of paying ``amount`` at each month's first NAV, up to the scheme's last one."""
    months = until(nav, as_of).groupBy("amfi_code", F.trunc("nav_date", "month").alias("month")).agg(
        F.min(F.struct("nav_date", "nav")).alias("first"), F.max(F.struct("nav_date", "nav")).alias("last")
    )
    schemes = months.groupBy("amfi_code").agg(F.max("last").alias("last"), F.sort_array(F.collect_list("first")).alias("firsts"))
    bought = F.filter("firsts", lambda p: p["nav_date"] < F.col("last.nav_date"))
    schemes = schemes.select("amfi_code", "last", bought.alias("bought")).where(F.size("bought") > 0)
    last = F.col("last.nav").cast("double")
    schemes = schemes.withColumns({
        "multiple": F.aggregate("bought", F.lit(0.0), lambda s, p: s + last / p["nav"].cast("double")),
        "days": F.transform("bought", lambda p: F.datediff(F.col("last.nav_date"), p["nav_date"])),
    })
    return schemes.select(
        "amfi_code",
        F.size("bought").cast("long").alias("instalments"),
        (F.size("bought") * F.lit(float(amount))).alias("invested_inr"),
        (F.col("multiple") * F.lit(float(amount))).alias("final_value_inr"),
        F.when(F.col("days")[0] >= 365, growth_rate(F.col("days"), F.col("multiple")) * 100).alias("sip_return_pct"),
    )


def nav_gap_report(nav: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Business days (Monday to Friday) without a NAV between a scheme's first and last one."""
    scheme = Window.partitionBy("amfi_code")
    dated = until(nav, as_of).select(
        "amfi_code", "nav_date", F.min("nav_date").over(scheme).alias("first_nav_date"), F.max("nav_date").over(scheme).alias("last_nav_date")
    )
    # A NAV on a weekend ends no gap; the first and last date bound the span whatever day they are.
    bounds = dated.where((F.weekday("nav_date") < 5) | F.col("nav_date").isin(F.col("first_nav_date"), F.col("last_nav_date")))
    before = F.lag("nav_date").over(scheme.orderBy("nav_date"))
    between = F.when(F.datediff("nav_date", before) > 1, F.sequence(F.date_add(before, 1), F.date_sub("nav_date", 1)))
    gap = F.filter(F.coalesce(between, F.array().cast("array<date>")), lambda d: F.weekday(d) < 5)
    gaps = bounds.withColumn("gap", gap)
    return gaps.groupBy("amfi_code", "first_nav_date", "last_nav_date").agg(
        F.sum(F.size("gap")).cast("long").alias("missing_days"),
        F.max(F.size("gap")).cast("long").alias("longest_gap_days"),
        F.sort_array(F.flatten(F.collect_list("gap"))).alias("missing_dates"),
    )


def fund_benchmark_beta(fm: DataFrame, nav: DataFrame, indices: DataFrame) -> DataFrame:
    """Beta, alpha, correlation and tracking error of each scheme from the days on which it and its index have a value."""
    closes = indices.where(F.col("close_value") > 0).select(
        F.col("index_name").alias("benchmark"), F.col("index_date").alias("nav_date"), F.col("close_value").cast("double").alias("close")
    )
    pairs = nav.join(fm.select("amfi_code", "benchmark"), "amfi_code").join(closes, ["benchmark", "nav_date"])
    order = Window.partitionBy("amfi_code").orderBy("nav_date")
    fund = F.col("nav").cast("double")
    returns = pairs.select(
        "amfi_code", "benchmark", (fund / F.lag(fund).over(order) - 1).alias("x"), (F.col("close") / F.lag("close").over(order) - 1).alias("y")
    ).where(F.col("x").isNotNull())
    sums = returns.groupBy("amfi_code", "benchmark").agg(
        F.count(F.lit(1)).alias("observations"),
        F.covar_samp("x", "y").alias("xy"), F.var_samp("x").alias("xx"), F.var_samp("y").alias("yy"),
        F.mean("x").alias("mean_x"), F.mean("y").alias("mean_y"), F.stddev_samp(F.col("x") - F.col("y")).alias("off"),
    ).where("observations >= 2")
    beta = F.when(F.col("yy") > 0, F.col("xy") / F.col("yy"))
    return sums.select(
        "amfi_code",
        "benchmark",
        "observations",
        beta.alias("beta"),
        ((F.col("mean_x") - beta * F.col("mean_y")) * TRADING_DAYS_PER_YEAR * 100).alias("alpha_ann_pct"),
        F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")).alias("correlation"),
        (F.col("off") * math.sqrt(TRADING_DAYS_PER_YEAR) * 100).alias("tracking_error_pct"),
    )


def rolling_returns(nav: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: tuple[int, ...] = HOLDING_YEARS) -> DataFrame:
    """Annual returns of every period of these lengths in a scheme's NAV history: worst, median, best, and the share of losses."""
    series = until(nav, as_of).select("amfi_code", "nav_date", F.col("nav").cast("double").alias("nav"))
    after = F.lead("nav_date").over(Window.partitionBy("amfi_code").orderBy("nav_date"))
    # Each NAV holds until the day before the next one, so that a start without a NAV finds the latest before it.
    held = series.withColumn("days", F.sequence("nav_date", F.coalesce(F.date_sub(after, 1), "nav_date")))
    held = held.select("amfi_code", F.explode("days").alias("start"), F.col("nav").alias("base"))
    periods = series.select("*", F.explode(F.array(*map(F.lit, years))).alias("holding_years"))
    periods = periods.withColumn("start", F.add_months("nav_date", -12 * F.col("holding_years"))).join(held, ["amfi_code", "start"])
    gain = (F.pow(F.col("nav") / F.col("base"), 1 / F.col("holding_years")) - 1) * 100
    return periods.withColumn("gain", gain).groupBy("amfi_code", "holding_years").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("gain").alias("worst_pct"),
        F.median("gain").alias("median_pct"),
        F.max("gain").alias("best_pct"),
        (F.count_if(F.col("nav") < F.col("base")) * 100 / F.count(F.lit(1))).alias("loss_share_pct"),
    )


def published_metrics_check(sp: DataFrame, trailing: DataFrame, risk: DataFrame, tolerance: float = MATCH_TOLERANCE) -> DataFrame:
    """Every published return, volatility and drawdown beside the figure computed from the NAV history, with a verdict."""

    def metrics(df: DataFrame, value: str) -> DataFrame:
        names = [m for m in PUBLISHED_METRICS if m in df.columns]
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias(value)) for m in names])
        return df.select("amfi_code", F.inline(pairs)).where(F.col(value).isNotNull())

    computed = union_all([metrics(df, "computed_pct") for df in (trailing, risk)])
    difference = F.col("published_pct").cast("double") - F.col("computed_pct")
    verdict = F.when(difference.isNull(), "unverifiable").when(F.abs(difference) <= tolerance, "match").otherwise("mismatch")
    checked = metrics(sp, "published_pct").join(computed, ["amfi_code", "metric"], "left")
    return checked.select("amfi_code", "metric", "published_pct", "computed_pct", difference.alias("difference_pct"), verdict.alias("verdict"))
