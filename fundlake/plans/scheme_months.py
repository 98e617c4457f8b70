"""A stored table of flows and month-end NAV per scheme and month, kept up to date as data arrive.

Each refresh reads only the transactions received since the one before and adds
one batch to the table: the new rows of the scheme-months that it changes. All
others stay as they are. The latest row of a scheme-month counts. Rows remember
the last arrival that they include, so a repeated refresh finds nothing to add; a
refresh that breaks off leaves a batch without a success mark, which nobody reads.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.sources.landing import matching_paths

KEYS = ["amfi_code", "month"]
COLUMNS = (
    "amfi_code bigint, month date, transactions bigint, invested_inr decimal(24,2), redeemed_inr decimal(24,2), month_end_nav decimal(12,4)"
)
# What a refresh needs to know besides: the date of the NAV, the last arrival included, and the number of the refresh.
STORED = f"{COLUMNS}, nav_date date, last_received timestamp, refresh int"


def _month(date: str) -> Column:
    return F.trunc(date, "month").alias("month")


def _latest(spark: SparkSession, target: str) -> DataFrame:
    """The latest row of every scheme-month; none before the first refresh."""
    batches = [posixpath.dirname(p) for p in matching_paths(spark, f"{target.rstrip('/')}/batch-*/_SUCCESS")]
    if not batches:
        return spark.createDataFrame([], STORED)
    rows = spark.read.schema(STORED).parquet(*batches)
    whole = F.struct(*[c for c in rows.columns if c not in KEYS])
    return rows.groupBy(*KEYS).agg(F.max_by(whole, "refresh").alias("row")).select(*KEYS, "row.*")


def scheme_months(spark: SparkSession, target: str) -> DataFrame:
    """The table stored in the folder ``target``: one row per scheme and month."""
    return _latest(spark, target).select(*[c.split()[0] for c in COLUMNS.split(", ")])


def refresh_scheme_months(
    transactions: DataFrame, navs: DataFrame, target: str, as_of: str, received_before: str | None = None
) -> None:
    """Add to the table in ``target`` what it does not include yet.

    ``transactions`` are clean, with their time of arrival, which must not lie
    before that of transactions already included; ``received_before`` leaves
    later ones to the next refresh. ``navs`` holds one NAV per scheme and day; a
    stored NAV stays unless a later day of its month has one. NAVs dated after ``as_of``
    don't count.
    """
    spark = transactions.sparkSession
    stored = _latest(spark, target)
    known = stored.agg(F.unix_micros(F.max("last_received")).alias("received"), F.coalesce(F.max("refresh"), F.lit(0)).alias("n")).first()
    new = transactions
    if known["received"] is not None:
        new = new.where(F.col("received_at") > F.timestamp_micros(F.lit(known["received"])))
    if received_before is not None:
        new = new.where(F.col("received_at") < F.lit(received_before).cast("timestamp"))

    def total(*types: str) -> Column:
        return F.sum(F.when(F.col("transaction_type").isin(*types), F.col("amount_inr")))

    flows = new.groupBy("amfi_code", _month("transaction_date")).agg(
        F.count("*").alias("transactions"),
        total("SIP", "Lumpsum").alias("invested_inr"),
        total("Redemption").alias("redeemed_inr"),
        F.max("received_at").alias("last_received"),
    )
    ends = navs.where(F.col("nav_date") <= F.lit(as_of).cast("date")).groupBy("amfi_code", _month("nav_date")).agg(
        F.max_by("nav", "nav_date").alias("month_end_nav"), F.max("nav_date").alias("nav_date")
    )
    old = stored.select(*KEYS, F.struct(*[c for c in stored.columns if c not in KEYS]).alias("old"))
    both = flows.join(ends, KEYS, "full").join(old, KEYS, "left")
    later = F.col("nav_date").isNotNull() & (F.col("old.nav_date").isNull() | (F.col("nav_date") > F.col("old.nav_date")))

    def added(name: str) -> Column:
        return (F.coalesce(F.col(f"old.{name}"), F.lit(0)) + F.coalesce(F.col(name), F.lit(0))).alias(name)

    changed = both.where(F.col("transactions").isNotNull() | later).select(
        *KEYS,
        *[added(c) for c in ("transactions", "invested_inr", "redeemed_inr")],
        *[F.when(later, F.col(c)).otherwise(F.col(f"old.{c}")).alias(c) for c in ("month_end_nav", "nav_date")],
        F.greatest("last_received", "old.last_received").alias("last_received"),
        F.lit(known["n"] + 1).alias("refresh"),
    )
    typed = changed.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in STORED.split(", ")])
    typed.write.parquet(f"{target.rstrip('/')}/batch-{uuid.uuid4().hex}")
