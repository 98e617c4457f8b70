"""Scheme-register and scheme-performance reports.

Inputs are the clean ``fund_master`` (fm) and clean ``scheme_performance``
(sp). Both are dimension-sized (one row per scheme); joins between them are
left to Catalyst, which broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numeric import exact_mean, round_to
from fundlake.functions.text import trigram_set, trigram_similarity

# Quartile labels of the peer ranking, best first.
QUARTILE_LABELS = (
    "🥇 Category Topper",
    "🟢 Top Quartile",
    "🟡 Second Quartile",
    "🟠 Third Quartile",
    "🔴 Bottom Quartile",
)

# Consistency labels by number of horizons beating the 3-year benchmark (3, 2, 1, 0).
CONSISTENCY_LABELS = ("Consistent Outperformer ✅", "Moderate Outperformer", "Inconsistent", "Underperformer ❌")

# Risk-return quadrant labels: beats and calm, beats only, calm only, neither.
QUADRANT_LABELS = (
    "Efficient (High Return, Low Risk)",
    "Outperformer (High Risk)",
    "Underperformer (Low Risk)",
    "Inefficient (Low Return, High Risk)",
)


def _joined(fm: DataFrame, sp: DataFrame) -> DataFrame:
    """Inner join on amfi_code; register attributes as ``fm_*``, metrics from sp."""
    f = fm.select(
        "amfi_code",
        *[F.col(c).alias(f"fm_{c}") for c in fm.columns if c != "amfi_code"],
    )
    return f.join(sp, "amfi_code", "inner")


def _alpha(places_precision: int = 9) -> Column:
    return round_to(F.col("return_3yr_pct") - F.col("benchmark_3yr_pct"), 2, places_precision)


def schemes_per_house(fm: DataFrame) -> DataFrame:
    """Schemes per fund house with Direct and Regular plan counts."""
    return (
        fm.groupBy("fund_house")
        .agg(
            F.count(F.lit(1)).alias("total_schemes"),
            F.count_if(F.col("plan") == "Direct").alias("direct_plans"),
            F.count_if(F.col("plan") == "Regular").alias("regular_plans"),
        )
        .orderBy(F.desc("total_schemes"), F.asc_nulls_last("fund_house"))
    )


def expense_by_category(fm: DataFrame) -> DataFrame:
    """Expense ratio mean / min / max (2 places) and fund count per (category, plan)."""
    e = F.col("expense_ratio_pct")
    return (
        fm.groupBy("category", "plan")
        .agg(
            round_to(exact_mean(e), 2, 5).alias("avg_expense_ratio_pct"),
            F.round(F.min(e), 2).cast("decimal(5,2)").alias("min_expense_ratio_pct"),
            F.round(F.max(e), 2).cast("decimal(5,2)").alias("max_expense_ratio_pct"),
            F.count(F.lit(1)).alias("fund_count"),
        )
        .orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("plan"))
    )


def expensive_funds(fm: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Schemes with expense ratio strictly above ``threshold``, most expensive first."""
    return (
        fm.where(F.col("expense_ratio_pct") > F.lit(threshold))
        .select("amfi_code", "scheme_name", "fund_house", "sub_category", "plan", "expense_ratio_pct")
        .orderBy(F.desc("expense_ratio_pct"), "amfi_code")
    )


def top_rated_funds(fm: DataFrame, sp: DataFrame, rating: int = 5) -> DataFrame:
    """Schemes rated ``rating`` stars with 3-year return and Sharpe, best return first (NULLs first)."""
    return (
        _joined(fm, sp)
        .where(F.col("morningstar_rating") == rating)
        .select(
            "amfi_code",
            F.col("fm_scheme_name").alias("scheme_name"),
            F.col("fm_fund_house").alias("fund_house"),
            F.col("fm_category").alias("category"),
            F.col("fm_plan").alias("plan"),
            "morningstar_rating",
            "return_3yr_pct",
            "sharpe_ratio",
        )
        .orderBy(F.desc_nulls_first("return_3yr_pct"), "amfi_code")
    )


def top_five_year_returns(sp: DataFrame, k: int = 10, nulls_first: bool = True) -> DataFrame:
    """Top ``k`` schemes by 5-year return with alpha over the 3-year benchmark."""
    order = F.desc_nulls_first("return_5yr_pct") if nulls_first else F.desc_nulls_last("return_5yr_pct")
    return (
        sp.orderBy(order, "amfi_code", "scheme_name")
        .limit(k)
        .select(
            "amfi_code",
            "scheme_name",
            "fund_house",
            "category",
            "return_1yr_pct",
            "return_3yr_pct",
            "return_5yr_pct",
            "benchmark_3yr_pct",
            _alpha().alias("alpha_vs_benchmark"),
            "morningstar_rating",
        )
    )


def best_sharpe_funds(fm: DataFrame, sp: DataFrame) -> DataFrame:
    """Schemes with positive Sharpe ratio and their risk figures, best first."""
    return (
        _joined(fm, sp)
        .where(F.col("sharpe_ratio") > 0)
        .select(
            "amfi_code",
            F.col("fm_scheme_name").alias("scheme_name"),
            F.col("fm_fund_house").alias("fund_house"),
            F.col("fm_category").alias("category"),
            "return_3yr_pct",
            "std_dev_ann_pct",
            "sharpe_ratio",
            "sortino_ratio",
            "max_drawdown_pct",
            "risk_grade",
        )
        .orderBy(F.desc("sharpe_ratio"), "amfi_code")
    )


def strong_fund_houses(fm: DataFrame, sp: DataFrame, threshold: float = 12) -> DataFrame:
    """Fund houses whose unrounded mean 3-year return is above ``threshold``."""
    r3 = F.col("return_3yr_pct")
    agg = (
        _joined(fm, sp)
        .groupBy(F.col("fm_fund_house").alias("fund_house"))
        .agg(
            F.count(F.lit(1)).alias("schemes_count"),
            exact_mean(r3).alias("_mean_r3"),
            exact_mean(F.col("sharpe_ratio")).alias("_mean_sharpe"),
            F.min(r3).alias("min_3yr_return"),
            F.max(r3).alias("max_3yr_return"),
        )
    )
    return (
        agg.where(F.col("_mean_r3") > F.lit(threshold))
        .select(
            "fund_house",
            "schemes_count",
            round_to(F.col("_mean_r3"), 2, 10).alias("avg_3yr_return"),
            round_to(F.col("_mean_sharpe"), 2, 10).alias("avg_sharpe_ratio"),
            "min_3yr_return",
            "max_3yr_return",
        )
        .orderBy(F.desc("avg_3yr_return"), "fund_house")
    )


def above_average_aum(sp: DataFrame) -> DataFrame:
    """Schemes whose AUM is strictly above their category's unrounded mean AUM."""
    base = sp.where(F.col("category").isNotNull() & F.col("aum_crore").isNotNull())
    means = base.groupBy("category").agg(exact_mean(F.col("aum_crore")).alias("_mean"))
    return (
        base.join(means, "category")
        .where(F.col("aum_crore") > F.col("_mean"))
        .select(
            "amfi_code",
            "scheme_name",
            "fund_house",
            "category",
            "aum_crore",
            round_to(F.col("_mean"), 0, 18).alias("category_avg_aum_crore"),
        )
        .orderBy("category", F.desc("aum_crore"), "amfi_code")
    )


def peer_quartile_rank(fm: DataFrame, sp: DataFrame) -> DataFrame:
    """Rank of 3-year return among (sub-category, plan) peers, NULL counting as best, with quartile labels."""
    peers = Window.partitionBy("fm_sub_category", "fm_plan")
    ranked = (
        _joined(fm, sp)
        .withColumn("rank_3yr_in_category", F.rank().over(peers.orderBy(F.desc_nulls_first("return_3yr_pct"))))
        .withColumn("peers_count", F.count(F.lit(1)).over(peers))
    )
    r, n = F.col("rank_3yr_in_category"), F.col("peers_count")
    label = (
        F.when(r == 1, QUARTILE_LABELS[0])
        .when(r <= F.ceil(n * F.lit(0.25)), QUARTILE_LABELS[1])
        .when(r <= F.ceil(n * F.lit(0.5)), QUARTILE_LABELS[2])
        .when(r <= F.ceil(n * F.lit(0.75)), QUARTILE_LABELS[3])
        .otherwise(QUARTILE_LABELS[4])
    )
    return ranked.select(
        "amfi_code",
        F.col("fm_scheme_name").alias("scheme_name"),
        F.col("fm_fund_house").alias("fund_house"),
        F.col("fm_sub_category").alias("sub_category"),
        F.col("fm_plan").alias("plan"),
        "return_3yr_pct",
        r.cast("int").alias("rank_3yr_in_category"),
        n.cast("long").alias("peers_count"),
        label.alias("quartile_label"),
    ).orderBy(F.asc_nulls_last("sub_category"), F.asc_nulls_last("plan"), "rank_3yr_in_category", "amfi_code")


def benchmark_beaters(fm: DataFrame, sp: DataFrame) -> DataFrame:
    """How many of the 1, 3 and 5-year returns beat the 3-year benchmark, with a label."""
    bench = F.col("benchmark_3yr_pct")
    score = sum(
        F.when(F.col(c) > bench, F.lit(1)).otherwise(F.lit(0))
        for c in ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct")
    )
    periods = F.col("periods_beating_benchmark")
    label = (
        F.when(periods == 3, CONSISTENCY_LABELS[0])
        .when(periods == 2, CONSISTENCY_LABELS[1])
        .when(periods == 1, CONSISTENCY_LABELS[2])
        .otherwise(CONSISTENCY_LABELS[3])
    )
    return (
        _joined(fm, sp)
        .withColumn("periods_beating_benchmark", score.cast("int"))
        .select(
            "amfi_code",
            F.col("fm_scheme_name").alias("scheme_name"),
            F.col("fm_fund_house").alias("fund_house"),
            F.col("fm_category").alias("category"),
            F.col("fm_plan").alias("plan"),
            "return_1yr_pct",
            "return_3yr_pct",
            "return_5yr_pct",
            "benchmark_3yr_pct",
            "alpha",
            "periods_beating_benchmark",
            label.alias("performance_label"),
        )
        .orderBy(F.desc("periods_beating_benchmark"), F.desc("return_3yr_pct"), "amfi_code")
    )


def fund_fact_sheet(fm: DataFrame, sp: DataFrame) -> DataFrame:
    """One row per joined scheme: register attributes with performance and risk metrics."""
    register = (
        "scheme_name",
        "fund_house",
        "category",
        "sub_category",
        "plan",
        "benchmark",
        "fund_manager",
        "launch_date",
        "expense_ratio_pct",
        "exit_load_pct",
        "risk_category",
    )
    return (
        _joined(fm, sp)
        .select(
            "amfi_code",
            *[F.col(f"fm_{c}").alias(c) for c in register],
            "return_1yr_pct",
            "return_3yr_pct",
            "return_5yr_pct",
            "benchmark_3yr_pct",
            _alpha().alias("alpha_3yr"),
            "beta",
            "sharpe_ratio",
            "sortino_ratio",
            "max_drawdown_pct",
            "aum_crore",
            "morningstar_rating",
            "risk_grade",
        )
        .orderBy(F.desc("sharpe_ratio"), "amfi_code")
    )


def risk_return_quadrant(sp: DataFrame, vol_limit: float = 18) -> DataFrame:
    """Volatility against 3-year return with a quadrant label; a test on NULL is false."""
    beats = F.coalesce(F.col("return_3yr_pct") > F.col("benchmark_3yr_pct"), F.lit(False))
    calm = F.coalesce(F.col("std_dev_ann_pct") < F.lit(vol_limit), F.lit(False))
    label = (
        F.when(beats & calm, QUADRANT_LABELS[0])
        .when(beats, QUADRANT_LABELS[1])
        .when(calm, QUADRANT_LABELS[2])
        .otherwise(QUADRANT_LABELS[3])
    )
    return sp.select(
        "amfi_code",
        "scheme_name",
        "fund_house",
        "category",
        F.col("std_dev_ann_pct").alias("risk_x_axis"),
        F.col("return_3yr_pct").alias("return_y_axis"),
        F.col("benchmark_3yr_pct").alias("benchmark_return"),
        "sharpe_ratio",
        label.alias("quadrant_label"),
    ).orderBy(F.asc_nulls_last("risk_x_axis"), "amfi_code")


def funds_per_category(fm: DataFrame) -> DataFrame:
    return (
        fm.groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_funds"))
        .orderBy(F.desc("total_funds"), F.asc_nulls_last("category"))
    )


def funds_per_house(fm: DataFrame) -> DataFrame:
    return (
        fm.groupBy("fund_house")
        .agg(F.count(F.lit(1)).alias("total_funds"))
        .orderBy(F.desc("total_funds"), F.asc_nulls_last("fund_house"))
    )


def top_one_year_returns(sp: DataFrame, k: int = 10, nulls_first: bool = True) -> DataFrame:
    """All metrics of the ``k`` schemes with the highest 1-year return."""
    order = F.desc_nulls_first("return_1yr_pct") if nulls_first else F.desc_nulls_last("return_1yr_pct")
    return sp.orderBy(order, "amfi_code", "scheme_name").limit(k)


def top_funds_by_aum(sp: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest schemes by assets under management."""
    return (
        sp.where(F.col("aum_crore").isNotNull())
        .orderBy(F.desc("aum_crore"), "amfi_code", "scheme_name")
        .limit(k)
        .select("amfi_code", "scheme_name", "fund_house", "category", "aum_crore")
    )


def expense_histogram(fm: DataFrame, lo: float = 0.0, hi: float = 2.5, bins: int = 10) -> DataFrame:
    """Schemes per expense-ratio bucket; buckets 1..bins always listed, open-ended 0 and bins+1 when non-empty."""
    e = F.col("expense_ratio_pct").cast("decimal(20,6)")
    lo_d = F.lit(str(lo)).cast("decimal(20,6)")
    hi_d = F.lit(str(hi)).cast("decimal(20,6)")
    inner = F.floor((e - lo_d) * F.lit(bins) / (hi_d - lo_d)).cast("int") + 1
    bucket = F.when(e < lo_d, 0).when(e > hi_d, bins + 1).when(e == hi_d, bins).otherwise(inner)
    counts = (
        fm.where(F.col("expense_ratio_pct").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("funds"))
    )
    spark = fm.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bucket"))
    edges = (
        all_bins.join(counts, "bucket", "left")
        .unionByName(counts.where((F.col("bucket") == 0) | (F.col("bucket") == bins + 1)))
    )
    width = (hi_d - lo_d) / F.lit(bins)
    b = F.col("bucket")
    lower = F.when(b == 0, F.lit(None)).when(b == bins + 1, hi_d).otherwise(lo_d + (b - 1) * width)
    upper = F.when(b == 0, lo_d).when(b == bins + 1, F.lit(None)).otherwise(lo_d + b * width)
    return edges.select(
        b.alias("bucket"),
        F.round(lower, 2).cast("decimal(5,2)").alias("lower"),
        F.round(upper, 2).cast("decimal(5,2)").alias("upper"),
        F.coalesce(F.col("funds"), F.lit(0)).cast("long").alias("funds"),
    ).orderBy("bucket")


def fund_name_search(fm: DataFrame, q: str, threshold: float = 0.3) -> DataFrame:
    """Schemes whose name has trigram similarity >= ``threshold`` to the query text."""
    query = trigram_set(F.lit(q))
    return (
        fm.select("amfi_code", "scheme_name", trigram_similarity(trigram_set("scheme_name"), query).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
        .orderBy(F.desc("similarity"), "amfi_code")
    )


def category_summary(fm: DataFrame, rounded: bool = True) -> DataFrame:
    """Per category: scheme count and half-even rounded means of expense and minimum amounts.

    ``rounded=False`` gives the plain means of expense and minimum SIP (as
    doubles), without the lump-sum column.
    """
    if not rounded:
        return (
            fm.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(
                F.count("scheme_name").alias("fund_count"),
                F.avg(F.col("expense_ratio_pct").cast("double")).alias("avg_expense_ratio"),
                F.avg(F.col("min_sip_amount").cast("double")).alias("avg_min_sip"),
            )
            .orderBy("category")
        )
    return (
        fm.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("scheme_name").alias("fund_count"),
            F.bround(exact_mean(F.col("expense_ratio_pct")), 2).cast("decimal(5,2)").alias("avg_expense_ratio"),
            F.bround(exact_mean(F.col("min_sip_amount").cast("decimal(20,0)")), 0).cast("int").alias("avg_min_sip"),
            F.bround(exact_mean(F.col("min_lumpsum_amount").cast("decimal(20,0)")), 0)
            .cast("int")
            .alias("avg_min_lumpsum"),
        )
        .orderBy("category")
    )
