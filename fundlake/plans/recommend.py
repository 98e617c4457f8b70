"""Scheme recommendations from transaction history.

An investor's segment is the age group and income band of their latest
transaction. Schemes are ranked within a segment by how many of its investors
hold them. Each investor is recommended the ``k`` best-ranked schemes of their
segment that they hold no transaction in.

The top ``k`` unheld schemes always lie within the segment's top ``k + h``,
where ``h`` is the number of schemes the investor holds. Each investor is
expanded to exactly those ``k + h`` rank slots and equi-joined to the
segment ranking on (segment, rank), so the work per investor is bounded by
their own history, never by investors times schemes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.plans.investors import income_segment

SEGMENT = ("age_group", "income_segment")


def investor_profiles(tx: DataFrame) -> DataFrame:
    """Per investor: the segment of their latest transaction (latest date, then latest arrival).

    Rows equal in date and arrival are ordered by age group, then income, a
    NULL lowest, so the choice is the same however the rows are partitioned.
    """
    latest = F.max(F.struct("transaction_date", "received_at", "age_group", "annual_income_lakh")).alias("_p")
    return tx.groupBy("investor_id").agg(latest).select(
        "investor_id",
        F.col("_p.age_group").alias("age_group"),
        income_segment(F.col("_p.annual_income_lakh")).alias("income_segment"),
    )


def holdings(tx: DataFrame) -> DataFrame:
    """Distinct (investor, scheme) pairs with any transaction."""
    return tx.select("investor_id", "amfi_code").distinct()


def segment_popularity(tx: DataFrame, fm: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """(segment, amfi_code, holders, rank): registered schemes ranked by holders in the segment."""
    profiles = profiles if profiles is not None else investor_profiles(tx)
    registered = fm.select("amfi_code").distinct()
    holders = (
        holdings(tx)
        .join(registered, "amfi_code", "left_semi")
        .join(profiles, "investor_id")
        .groupBy(*SEGMENT, "amfi_code")
        .agg(F.count(F.lit(1)).alias("holders"))
    )
    order = Window.partitionBy(*SEGMENT).orderBy(F.desc("holders"), "amfi_code")
    return holders.withColumn("rank", F.row_number().over(order))


def recommend_funds(tx: DataFrame, fm: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` recommended schemes per investor, best first, with the segment holder count as score."""
    profiles = investor_profiles(tx)
    held = holdings(tx)
    popular = segment_popularity(tx, fm, profiles)
    slots = (
        profiles.join(held.groupBy("investor_id").agg(F.count(F.lit(1)).alias("_held")), "investor_id")
        .select("investor_id", *SEGMENT, F.explode(F.sequence(F.lit(1), F.col("_held") + F.lit(k))).alias("rank"))
    )
    # Segments compare NULL-safe: an unknown age group is a segment of its own.
    p = popular.select(*[F.col(c).alias(f"_p_{c}") for c in (*SEGMENT, "rank")], "amfi_code", "holders")
    on = [slots[c].eqNullSafe(p[f"_p_{c}"]) for c in SEGMENT] + [slots["rank"] == p["_p_rank"]]
    candidates = (
        slots.join(p, on, "inner")
        .select("investor_id", *SEGMENT, "rank", "amfi_code", "holders")
        .join(held, ["investor_id", "amfi_code"], "left_anti")
    )
    ranked = candidates.withColumn(
        "recommendation_rank", F.row_number().over(Window.partitionBy("investor_id").orderBy("rank"))
    )
    names = fm.select("amfi_code", "scheme_name").dropDuplicates(["amfi_code"])
    return (
        ranked.where(F.col("recommendation_rank") <= k)
        .join(names, "amfi_code", "left")
        .select(
            "investor_id",
            F.col("recommendation_rank").cast("int").alias("recommendation_rank"),
            "amfi_code",
            "scheme_name",
            F.col("holders").alias("segment_holders"),
            *SEGMENT,
        )
    )
