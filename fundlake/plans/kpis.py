"""Industry dashboard figures and load verification counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.audit import union_all


def kpi_snapshot(fm: DataFrame, aum: DataFrame, sip: DataFrame, tx: DataFrame) -> DataFrame:
    """One row: houses, schemes, latest industry AUM, latest SIP inflow, investors, transactions.

    Each figure is a one-row aggregate; the cross join only combines those
    single rows.
    """
    register = fm.agg(
        F.count_distinct("fund_house").alias("total_amcs"), F.count(F.lit(1)).alias("total_schemes")
    )
    latest_aum = (
        aum.where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.sum("aum_crore").alias("total"))
        .agg(F.max_by("total", "snapshot_date").cast("decimal(24,2)").alias("latest_industry_aum_crore"))
    )
    # The latest month's inflow; should two rows share the month, the larger inflow.
    latest_sip = sip.where(F.col("month").isNotNull()).agg(
        F.max(F.struct("month", "sip_inflow_crore"))["sip_inflow_crore"].alias("latest_monthly_sip_crore")
    )
    activity = tx.agg(
        F.count_distinct("investor_id").alias("total_unique_investors"), F.count(F.lit(1)).alias("total_transactions")
    )
    return register.crossJoin(latest_aum).crossJoin(latest_sip).crossJoin(activity).select(
        "total_amcs",
        "total_schemes",
        "latest_industry_aum_crore",
        "latest_monthly_sip_crore",
        "total_unique_investors",
        "total_transactions",
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per named table, largest first."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return union_all(counts).orderBy(F.desc("row_count"), "table_name")
