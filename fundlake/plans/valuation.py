"""What investors hold: transactions priced at the scheme's NAV, positions, realised gains and sector exposure.

``tx`` and ``nav`` are the clean transactions and NAV history. A popular scheme
has a large share of all transactions, so they meet prices by scheme and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.plans.cleaners import DEFAULT_AS_OF
from fundlake.plans.investors import PURCHASE_TYPES

# A transaction is priced at the first NAV from its own day to so many days later.
PRICE_DAYS = 7


def is_purchase() -> Column:
    return F.col("transaction_type").isin(*PURCHASE_TYPES)


def daily_prices(nav: DataFrame, days: int = PRICE_DAYS) -> DataFrame:
    """(amfi_code, transaction_date, price): for each day the first NAV from then to ``days`` later."""
    before = F.lag("nav_date").over(Window.partitionBy("amfi_code").orderBy("nav_date"))
    first = F.greatest(F.date_sub("nav_date", days), F.date_add(before, 1))
    covered = nav.withColumn("days", F.sequence(first, "nav_date"))
    return covered.select("amfi_code", F.explode("days").alias("transaction_date"), F.col("nav").alias("price"))


def price_transactions(tx: DataFrame, nav: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = PRICE_DAYS) -> DataFrame:
    """Purchases and redemptions with ``price`` and ``units``; both are NULL where no NAV is near enough.

    Units are rounded half away from zero to 4 places.
    """
    prices = daily_prices(nav.where(F.col("nav_date") <= F.lit(as_of)), days)
    traded = tx.where(is_purchase() | (F.col("transaction_type") == "Redemption")).select(
        "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr"
    )
    # Wide enough that the quotient, which Spark rounds too, cannot be rounded up to a tie.
    units = F.round(F.col("amount_inr").cast("decimal(19,7)") / F.col("price"), 4).cast("decimal(20,4)")
    return traded.join(prices, ["amfi_code", "transaction_date"], "left").withColumn("units", units)


def _signed(value: str, purchase: bool) -> Column:
    return F.coalesce(F.sum(F.when(is_purchase() if purchase else ~is_purchase(), F.col(value))), F.lit(0))


def investor_positions(priced: DataFrame, nav: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per investor and scheme: money in and out, units held, their value at the latest NAV, and the gain."""
    latest = nav.where(F.col("nav_date") <= F.lit(as_of)).groupBy("amfi_code").agg(F.max_by("nav", "nav_date").alias("last_nav"))
    held = priced.where(F.col("price").isNotNull()).groupBy("investor_id", "amfi_code").agg(
        _signed("amount_inr", True).cast("decimal(24,2)").alias("invested_inr"),
        _signed("amount_inr", False).cast("decimal(24,2)").alias("redeemed_inr"),
        (_signed("units", True) - _signed("units", False)).cast("decimal(24,4)").alias("units"),
    )
    value = F.round(F.col("units") * F.col("last_nav"), 2).cast("decimal(32,2)")
    gain = F.col("market_value_inr") + F.col("redeemed_inr") - F.col("invested_inr")
    valued = held.join(latest, "amfi_code").withColumn("market_value_inr", value)
    return valued.select(
        "investor_id", "amfi_code", "invested_inr", "redeemed_inr", "units", "market_value_inr", gain.cast("decimal(33,2)").alias("gain_inr")
    )


def matched_units(priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Redeemed units matched with the oldest purchases still held, and redeemed units that no holding covers.

    Bought and redeemed units of an investor in a scheme are laid end to end on
    one axis. Each stretch between two neighbouring ends then belongs to one day
    of purchase and one of redemption, so no purchase meets every redemption.
    """
    days = (
        priced.where(F.col("price").isNotNull())
        .groupBy("investor_id", "amfi_code", F.col("transaction_date").alias("day"))
        .agg(_signed("units", True).alias("bought"), _signed("units", False).alias("sold"), F.first("price").alias("price"))
    )
    so_far = Window.partitionBy("investor_id", "amfi_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.withColumns({"all_bought": F.sum("bought").over(so_far), "all_sold": F.sum("sold").over(so_far)})
    # Redemptions beyond the holding count for nothing: they lower all later sums by the largest excess so far.
    excess = F.greatest(F.max(F.col("all_sold") - F.col("all_bought")).over(so_far), F.lit(0))
    sums = sums.withColumn("excess", excess)
    before = F.lag("excess", 1, 0).over(Window.partitionBy("investor_id", "amfi_code").orderBy("day"))
    sums = sums.withColumns({"covered": F.col("all_sold") - F.col("excess"), "uncovered": F.col("excess") - before})
    uncovered = sums.where("uncovered > 0").select(
        "investor_id", "amfi_code", F.col("day").alias("sold_on"), F.col("uncovered").cast("decimal(24,4)").alias("units")
    )
    bought = sums.where("bought > 0").select("investor_id", "amfi_code", F.col("all_bought").alias("end"), F.struct("day", "price").alias("buy"), F.lit(None).alias("sale"))
    sold = sums.where("sold > uncovered").select("investor_id", "amfi_code", F.col("covered").alias("end"), F.lit(None).alias("buy"), F.struct("day", "price").alias("sale"))
    ends = bought.union(sold).groupBy("investor_id", "amfi_code", "end").agg(F.max("buy").alias("buy"), F.max("sale").alias("sale"))
    axis = Window.partitionBy("investor_id", "amfi_code").orderBy("end")
    ahead = axis.rowsBetween(0, Window.unboundedFollowing)
    stretches = ends.select(
        "investor_id",
        "amfi_code",
        (F.col("end") - F.lag("end", 1, 0).over(axis)).alias("units"),
        F.first("buy", ignorenulls=True).over(ahead).alias("buy"),
        F.first("sale", ignorenulls=True).over(ahead).alias("sale"),
    )
    return stretches.where(F.col("sale").isNotNull()), uncovered


def realised_gains(matched: DataFrame) -> DataFrame:
    """Capital gains per investor, scheme, day of purchase and day of redemption, from :func:`matched_units`."""
    units = F.sum("units").cast("decimal(24,4)").alias("units")
    lots = matched.groupBy("investor_id", "amfi_code", "buy", "sale").agg(units)
    cost, proceeds = (F.round(F.col("units") * F.col(f"{side}.price"), 2).cast("decimal(32,2)") for side in ("buy", "sale"))
    return lots.withColumns({"cost_inr": cost, "proceeds_inr": proceeds}).select(
        "investor_id",
        "amfi_code",
        F.col("buy.day").alias("bought_on"),
        F.col("sale.day").alias("sold_on"),
        "units",
        "cost_inr",
        "proceeds_inr",
        (F.col("proceeds_inr") - F.col("cost_inr")).cast("decimal(33,2)").alias("gain_inr"),
        F.datediff("sale.day", "buy.day").alias("holding_days"),
    )


def investor_sector_exposure(positions: DataFrame, ph: DataFrame, date: dt.date | None = None) -> DataFrame:
    """How much of each investor's money sits in each sector, through the stocks of the schemes held.

    Holdings of one portfolio date count, the latest unless ``date`` is given.
    A symbol belongs to the first of its sectors in code-point order.
    """
    day = F.lit(date) if date else ph.agg(F.max("portfolio_date")).scalar()
    rows = ph.where((F.col("portfolio_date") == day) & (F.col("weight_pct") > 0) & (F.col("weight_pct") <= 100))
    sectors = rows.groupBy("stock_symbol").agg(F.min("sector").alias("sector"))
    weights = (
        rows.groupBy("amfi_code", "stock_symbol").agg(F.max("weight_pct").alias("weight_pct"))
        .join(sectors, "stock_symbol")
        .groupBy("amfi_code", "sector").agg(F.sum("weight_pct").cast("double").alias("weight_pct"))
    )
    held = positions.where(F.col("market_value_inr") > 0).select(
        "investor_id", "amfi_code", F.col("market_value_inr").cast("double").alias("value"),
        F.sum("market_value_inr").over(Window.partitionBy("investor_id")).cast("double").alias("total"),
    )
    exposure = F.sum(F.col("value") * F.col("weight_pct") / 100)
    return held.join(weights, "amfi_code").groupBy("investor_id", "sector").agg(
        exposure.alias("exposure_inr"), (exposure * 100 / F.first("total")).alias("share_pct")
    )
