"""Portfolio-holdings reports over clean ``portfolio_holdings`` (ph)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numeric import exact_mean, round_to
from fundlake.operators.graph import connected_components
from fundlake.operators.shared_weight import pairs_by_shared_weight


def sector_concentration(ph: DataFrame, fm: DataFrame) -> DataFrame:
    """Weight and stock count per (scheme name, house, sector), all portfolio dates together."""
    return (
        ph.join(fm.select("amfi_code", "scheme_name", "fund_house"), "amfi_code", "inner")
        .groupBy("scheme_name", "fund_house", "sector")
        .agg(
            round_to(F.sum("weight_pct"), 2, 16).alias("sector_weight_pct"),
            F.count("stock_symbol").alias("stocks_in_sector"),
        )
        .orderBy(
            F.asc_nulls_last("scheme_name"),
            F.desc("sector_weight_pct"),
            F.asc_nulls_last("fund_house"),
            F.asc_nulls_last("sector"),
        )
    )


def stock_overlap(ph: DataFrame, min_funds: int = 3) -> DataFrame:
    """Stocks held by at least ``min_funds`` schemes, with mean weight and total value."""
    return (
        ph.groupBy("stock_symbol", "stock_name", "sector")
        .agg(
            F.count_distinct("amfi_code").alias("fund_count"),
            round_to(exact_mean(F.col("weight_pct")), 2, 8).alias("avg_weight_pct"),
            round_to(F.sum("market_value_cr"), 2, 24).alias("total_market_value_cr"),
        )
        .where(F.col("fund_count") >= min_funds)
        .orderBy(F.desc("fund_count"), F.desc("total_market_value_cr"), "stock_symbol", "stock_name")
    )


def latest_portfolio_date(ph: DataFrame) -> DataFrame:
    """One row: the latest portfolio date present."""
    return ph.agg(F.max("portfolio_date").alias("portfolio_date"))


def scheme_weights(ph: DataFrame, on_date: dt.date | None = None) -> DataFrame:
    """(amfi_code, stock_symbol, weight) on one date, weight > 0, largest weight per symbol."""
    rows = ph.where(F.col("weight_pct") > 0)
    if on_date is None:
        rows = rows.join(F.broadcast(latest_portfolio_date(ph)), "portfolio_date", "left_semi")
    else:
        rows = rows.where(F.col("portfolio_date") == F.lit(on_date))
    return rows.groupBy("amfi_code", "stock_symbol").agg(F.max("weight_pct").alias("weight"))


def _overlapping_pairs(ph: DataFrame, min_overlap: float, on_date: dt.date | None, links_only: bool = False) -> DataFrame:
    """(a, b, common, shared) of the schemes that overlap enough; weights are hundredths of a percent."""
    holdings = scheme_weights(ph, on_date).select(
        F.col("amfi_code").alias("owner"), F.col("stock_symbol").alias("item"), (F.col("weight") * 100).cast("long").alias("weight")
    )
    return pairs_by_shared_weight(holdings, ceil(Decimal(str(min_overlap)) * 100), links_only)


def fund_pair_overlap(ph: DataFrame, min_overlap: float = 25, on_date: dt.date | None = None) -> DataFrame:
    """Pairs of schemes (a < b) whose shared weight sum(min(w_a, w_b)) reaches ``min_overlap``."""
    return _overlapping_pairs(ph, min_overlap, on_date).select(
        F.col("a").alias("amfi_code_a"),
        F.col("b").alias("amfi_code_b"),
        F.col("common").alias("common_stocks"),
        (F.col("shared").cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("overlap_pct"),
    )


def fund_overlap_clusters(ph: DataFrame, min_overlap: float = 50, on_date: dt.date | None = None) -> DataFrame:
    """Connected components of schemes linked by portfolio overlap >= ``min_overlap``."""
    nodes = scheme_weights(ph, on_date).select(F.col("amfi_code").alias("id")).distinct()
    edges = _overlapping_pairs(ph, min_overlap, on_date, links_only=True).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("amfi_code"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def portfolio_changes(ph: DataFrame) -> DataFrame:
    """What each scheme bought, sold, raised and cut between consecutive portfolio dates.

    A holding also counts as the previous weight of the scheme's next date, so
    one aggregation puts both weights of a stock beside each other.
    """
    weights = ph.where(F.col("portfolio_date").isNotNull() & (F.col("weight_pct") > 0)).groupBy(
        "amfi_code", "portfolio_date", "stock_symbol"
    ).agg(F.max("weight_pct").alias("weight"))
    scheme = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    dates = weights.select("amfi_code", "portfolio_date").distinct().select(
        "*", F.lag("portfolio_date").over(scheme).alias("before"), F.lead("portfolio_date").over(scheme).alias("after")
    )
    dated = weights.join(dates, ["amfi_code", "portfolio_date"])
    nothing = F.lit(0).cast("decimal(6,2)")
    now = dated.where(F.col("before").isNotNull()).select("amfi_code", "portfolio_date", "stock_symbol", nothing.alias("old"), F.col("weight").alias("new"))
    then = dated.where(F.col("after").isNotNull()).select("amfi_code", "after", "stock_symbol", "weight", nothing)
    both = now.union(then).groupBy("amfi_code", "portfolio_date", "stock_symbol").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old == 0, "entered").when(new == 0, "exited").when(new > old, "increased").when(new < old, "reduced").otherwise("unchanged")
    )
    return both.select(
        "amfi_code", "portfolio_date", "stock_symbol", old.alias("previous_weight_pct"), new.alias("weight_pct"),
        (new - old).cast("decimal(7,2)").alias("change_pct"), action.alias("action"),
    )
