"""Transaction-fact reports over clean ``investor_transactions`` (tx).

tx is the largest table and skewed (one scheme and a few investors hold a
large share of rows). Every report here is a hash aggregation: partial
aggregation on each partition shrinks a hot key to one row per partition
before the shuffle. Distinct counts shuffle on (group, investor_id), which
spreads a hot group across investors. Shares of a total are a window over
the small aggregated result, never over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numeric import exact_mean, round_to, share_pct, to_crore

# Income bands in lakh rupees per year: upper bounds (exclusive) and labels;
# NULL and everything from 30 up is the top band.
INCOME_BANDS = ((5, "Low (<5L)"), (15, "Middle (5-15L)"), (30, "Upper-Middle (15-30L)"))
TOP_INCOME_BAND = "High (30L+)"

PURCHASE_TYPES = ("SIP", "Lumpsum")


def _ticket(amount: str = "amount_inr") -> Column:
    return round_to(exact_mean(F.col(amount)), 0, 18)


def _all_rows() -> Window:
    return Window.partitionBy()


def volume_by_type(tx: DataFrame) -> DataFrame:
    """Count, value, mean ticket and share of all rows per transaction type."""
    agg = tx.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount_inr").cast("decimal(24,2)").alias("total_amount_inr"),
        _ticket().alias("avg_ticket_size_inr"),
    )
    total = F.sum("transaction_count").over(_all_rows())
    return agg.withColumn("pct_of_total", share_pct(F.col("transaction_count"), total, 1, 4)).orderBy(
        F.desc("total_amount_inr"), F.asc_nulls_last("transaction_type")
    )


def investor_demographics(tx: DataFrame) -> DataFrame:
    """Distinct investors and transactions per (age group, gender)."""
    return (
        tx.groupBy("age_group", "gender")
        .agg(
            F.count_distinct("investor_id").alias("unique_investors"),
            F.count(F.lit(1)).alias("total_transactions"),
        )
        .orderBy(F.asc_nulls_last("age_group"), F.asc_nulls_last("gender"))
    )


def city_tier_flows(tx: DataFrame) -> DataFrame:
    """SIP and lump-sum flows per city tier with share of the filtered rows."""
    agg = (
        tx.where(F.col("transaction_type").isin(*PURCHASE_TYPES))
        .groupBy("city_tier")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("investor_id").alias("unique_investors"),
            to_crore(F.sum("amount_inr")).alias("total_inflow_crore"),
            _ticket().alias("avg_ticket_size"),
        )
    )
    total = F.sum("transaction_count").over(_all_rows())
    return agg.withColumn("pct_transactions", share_pct(F.col("transaction_count"), total, 1, 4)).orderBy(
        F.desc("total_inflow_crore"), F.asc_nulls_last("city_tier")
    )


def payment_mode_mix(tx: DataFrame) -> DataFrame:
    """Count and mean amount per (payment mode, transaction type)."""
    return (
        tx.groupBy("payment_mode", "transaction_type")
        .agg(F.count(F.lit(1)).alias("transactions"), _ticket().alias("avg_amount"))
        .orderBy(F.desc("transactions"), F.asc_nulls_last("payment_mode"), F.asc_nulls_last("transaction_type"))
    )


def income_segment(income: Column) -> Column:
    out = None
    for bound, label in INCOME_BANDS:
        out = F.when(income < bound, label) if out is None else out.when(income < bound, label)
    return out.otherwise(TOP_INCOME_BAND)


def investor_segments(tx: DataFrame) -> DataFrame:
    """Investors, mean ticket and SIP / lump-sum shares per (age group, income band)."""
    n = F.count(F.lit(1))
    return (
        tx.groupBy("age_group", income_segment(F.col("annual_income_lakh")).alias("income_segment"))
        .agg(
            F.count_distinct("investor_id").alias("unique_investors"),
            _ticket().alias("avg_ticket_size"),
            share_pct(F.count_if(F.col("transaction_type") == "SIP"), n, 1, 4).alias("sip_pct"),
            share_pct(F.count_if(F.col("transaction_type") == "Lumpsum"), n, 1, 4).alias("lumpsum_pct"),
        )
        .orderBy(F.asc_nulls_last("age_group"), "income_segment")
    )


def state_distribution(tx: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` (state, city tier) pairs by value over all transaction types."""
    return (
        tx.groupBy("state", "city_tier")
        .agg(
            F.count_distinct("investor_id").alias("unique_investors"),
            F.count(F.lit(1)).alias("total_transactions"),
            to_crore(F.sum("amount_inr")).alias("total_inflow_crore"),
            _ticket().alias("avg_ticket_size"),
        )
        .orderBy(F.desc("total_inflow_crore"), F.asc_nulls_last("state"), F.asc_nulls_last("city_tier"))
        .limit(k)
    )


def _flow_sums() -> list[Column]:
    amount, ttype = F.col("amount_inr"), F.col("transaction_type")
    invested = F.sum(F.when(ttype.isin(*PURCHASE_TYPES), amount).otherwise(F.lit(0)))
    redeemed = F.sum(F.when(ttype == "Redemption", amount).otherwise(F.lit(0)))
    return [
        invested.cast("decimal(24,2)").alias("invested_inr"),
        redeemed.cast("decimal(24,2)").alias("redeemed_inr"),
        (invested - redeemed).cast("decimal(25,2)").alias("net_inr"),
        F.count(F.lit(1)).alias("transactions"),
    ]


def monthly_net_flows(tx: DataFrame) -> DataFrame:
    """Monthly invested, redeemed and net amounts, with month-on-month growth of investment."""
    monthly = tx.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(*_flow_sums())
    prev = F.lag("invested_inr").over(Window.partitionBy().orderBy("month"))
    growth = (F.try_divide(F.col("invested_inr"), prev) - F.lit(1)) * F.lit(100)
    return monthly.withColumn("invested_growth_pct", F.round(growth, 2).cast("decimal(12,2)")).orderBy("month")


def investor_net_positions(tx: DataFrame) -> DataFrame:
    """Per (investor, scheme): invested, redeemed, net, transactions and activity span."""
    return tx.groupBy("investor_id", "amfi_code").agg(
        *_flow_sums(),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def approx_distinct_investors_by_fund(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct investors per scheme (relative std. error ``rsd``), exact row count."""
    return tx.groupBy("amfi_code").agg(
        F.approx_count_distinct("investor_id", rsd).alias("approx_investors"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_income_percentiles(
    tx: DataFrame, percentiles: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 100_000
) -> DataFrame:
    """Approximate income percentiles (Greenwald-Khanna sketch, rank error <= n / accuracy)."""
    income = F.col("annual_income_lakh").cast("double")
    values = tx.where(income.isNotNull()).agg(F.percentile_approx(income, list(percentiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("v"))
    return (
        values.select(F.inline(pairs))
        .toDF("p", "income_value")
        .select(F.col("p").cast("double"), F.col("income_value").cast("double"))
    )


def sip_cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of the investors who began SIPs in a month that pay an instalment in each later month."""
    months = tx.where(F.col("transaction_type") == "SIP").groupBy("investor_id").agg(
        F.collect_set(F.trunc("transaction_date", "month")).alias("months")
    )
    first = F.array_min("months")
    active = months.select(first.alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_investors"))
    # Everyone pays in the first month, so the largest count is the cohort's size.
    size = F.max("active_investors").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_investors"), "active_investors",
        share_pct(F.col("active_investors"), size, 1, 4).alias("retention_pct"),
    )


def scheme_flow_by_category(tx: DataFrame, fm: DataFrame, inflows: DataFrame) -> DataFrame:
    """Monthly flows per sub-category from transactions, beside the published net inflow."""
    amount = F.col("amount_inr")
    invested = F.coalesce(F.sum(F.when(F.col("transaction_type").isin(*PURCHASE_TYPES), amount)), F.lit(0))
    redeemed = F.coalesce(F.sum(F.when(F.col("transaction_type") == "Redemption", amount)), F.lit(0))
    # Summed per scheme before the join, which then moves no single transactions.
    schemes = tx.groupBy("amfi_code", F.trunc("transaction_date", "month").alias("month")).agg(
        invested.cast("decimal(24,2)").alias("invested"), redeemed.cast("decimal(24,2)").alias("redeemed")
    )
    flows = schemes.join(fm.select("amfi_code", F.col("sub_category").alias("category")), "amfi_code").select(
        "month", "category", "invested", "redeemed", F.lit(None).cast("decimal(12,2)").alias("published")
    )
    nothing = F.lit(0).cast("decimal(24,2)")
    published = inflows.where(F.col("month").isNotNull()).select("month", "category", nothing, nothing, "net_inflow_crore")
    sums = flows.union(published).groupBy("month", "category").agg(
        F.sum("invested").cast("decimal(24,2)").alias("invested_inr"),
        F.sum("redeemed").cast("decimal(24,2)").alias("redeemed_inr"),
        F.sum("published").cast("decimal(22,2)").alias("published_crore"),
    )
    net = (F.col("invested_inr") - F.col("redeemed_inr")).cast("decimal(25,2)")
    in_crore = net * F.lit("0.0000001").cast("decimal(7,7)")
    return sums.select(
        "month", "category", "invested_inr", "redeemed_inr", net.alias("net_inr"), "published_crore",
        F.round(in_crore - F.col("published_crore"), 2).cast("decimal(24,2)").alias("difference_crore"),
    )


def kyc_redemption_breaches(tx: DataFrame, limit: int = 50_000) -> DataFrame:
    """Days on which an investor redeemed more than ``limit`` rupees, some of it without verified KYC."""
    unverified = ~F.coalesce(F.col("kyc_status") == "Verified", F.lit(False))
    days = tx.where(F.col("transaction_type") == "Redemption").groupBy("investor_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.sum("amount_inr").cast("decimal(24,2)").alias("redeemed_inr"),
        F.bool_or(unverified).alias("unverified"),
    )
    over = days.where(F.col("unverified") & (F.col("redeemed_inr") > limit)).drop("unverified")
    return over.withColumn("excess_inr", (F.col("redeemed_inr") - F.lit(limit)).cast("decimal(25,2)"))
