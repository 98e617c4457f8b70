"""Mixing sources to target weights by Pareto order sampling.

Every source gets a word budget: its share of a total by weight, at most
``max_copies`` times its own size, with the excess dealt again to the others.
A document's expected number of copies is its source's budget over its
source's size (times an optional weight of its own). The whole part is taken
for certain. The fraction is an inclusion probability p: documents are ranked
by the odds of a uniform random number divided by the odds of p, and taken from
the lowest rank on until the source's remaining words are reached.

The random number is a hash of the row, so reruns agree. A source may hold any
share of the rows: ranks are first counted in ``BINS`` bins per source with
map-side sums, and only the one bin in which a budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import WORD_BREAKS, computed, stored, unused_name, whole_text

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
BINS = 4096


def count_words(text: Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source with ``source`` and ``source_size``.

    Weights are dealt to the sources in code-point order, null last, repeating.
    Water-filling: with the sources ordered by cap over weight, the common
    level is the largest of (words left) / (weights left) over all positions.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position + 1))
    capped = weighted.withColumn("cap", F.col("source_size") * float(max_copies))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target"))


def _copies_and_rank(expected: Column, draw: Column, max_copies: int) -> tuple[Column, Column]:
    """Certain copies, and the Pareto rank (0 to 1) for one more; the rank is null if there can be no more."""
    capped = F.least(expected, F.lit(float(max_copies)))
    whole = F.floor(capped + 1e-12)
    share = F.least(F.greatest(capped - whole, F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = (draw / (1 - draw)) / (share / (1 - share))
    return whole, F.when(whole < max_copies, odds / (1 + odds))


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weight: str | None = None,
    weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES, seed: int = 17,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies.

    ``copies`` is how often the mix takes the row, from 0 to ``max_copies``.
    ``weight`` names a column of relative preferences inside a source (null or
    negative counts as 0). A null text has size 0; documents without words are
    taken as often as is certain. Null sources form one source. Rows that are
    equal in key, source and text share one random number and are taken or left
    together. A column already called ``mix`` is replaced.
    """
    names = [unused_name(docs, n) for n in ("size_", "draw_", "own_", "pref_", "rates_")]
    size, draw, own, pref, rates = names
    drop = [c for c in docs.columns if c.lower() == "mix"]
    base = docs.drop(*drop)
    preference = F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)), F.lit(0.0)) if weight else F.lit(1.0)
    uniform = ((F.xxhash64(F.col(key), F.col(source), F.col(text), F.lit(seed)).bitwiseAND(F.lit(2**52 - 1))) + 0.5) / float(2**52)
    facts = F.struct(count_words(F.col(text)).alias(size), uniform.alias(draw), F.col(source).alias(own), preference.alias(pref))
    small = stored(computed(base, "facts", facts).select("facts.*"), "mix-sizes")

    per_source = small.groupBy(F.col(own).alias("source")).agg(F.sum(size).alias("source_size"), F.sum(F.col(size) * F.col(pref)).alias("preferred"))
    per_source = stored(per_source, "mix-sources")
    targets = source_targets(per_source.select("source", "source_size"), weights, total_share, max_copies)
    plan = targets.alias("t").join(per_source.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        F.col("t.source").alias("source"), "t.source_size", "target",
        # Expected copies of a document are rate times its preference.
        F.when(F.col("preferred") > 0, F.col("target") / F.col("preferred")).otherwise(0.0).alias("rate"),
    )
    plan = stored(plan, "mix-plan")

    whole, rank = _copies_and_rank(F.col("rate") * F.col(pref), F.col(draw), max_copies)
    joined = small.join(plan, F.col(own).eqNullSafe(F.col("source")))
    ranked = joined.select("source", "target", F.col(size).alias("size"), whole.alias("whole"), rank.alias("rank"))
    certain = ranked.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("whole"))).alias("left"))
    bins = ranked.where("rank is not null").groupBy("source", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)).alias("bin")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bin")
    reached = bins.withColumn("upto", F.sum("words").over(running))
    ending = reached.alias("b").join(certain.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source"))).where(
        (F.col("upto") > F.col("left")) & (F.col("upto") - F.col("words") <= F.col("left"))
    ).select(F.col("b.source").alias("end_source"), "bin", (F.col("left") - F.col("upto") + F.col("words")).alias("room"))
    ending = stored(ending, "mix-ends")
    # Inside the bin, take documents while that brings the words nearer to the budget.
    inside = ranked.join(ending, F.col("source").eqNullSafe(F.col("end_source")) & (F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)) == F.col("bin")))
    by_rank = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    taken = inside.withColumn("upto", F.sum("size").over(by_rank)).where(F.col("upto") - F.col("size") / 2 <= F.col("room"))
    cuts = taken.groupBy("source").agg(F.max("rank").alias("cut"))
    final = plan.join(ending, F.col("source").eqNullSafe(F.col("end_source")), "left").drop("end_source")
    final = final.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        F.col("p.source").alias("source"), "source_size", "target", "rate",
        # Without a bin in which the budget ends, all documents with a rank are taken (or none, if no words are left).
        F.coalesce("cut", F.col("bin") / float(BINS), F.lit(1.0)).alias("cut"),
    )
    final = stored(final, "mix-cuts").select(F.struct("*").alias(rates))

    sized = computed(base, unused_name(base, "facts_"), facts)
    f, r = F.col(sized.columns[-1]), F.col(rates)
    out = sized.join(final, f[own].eqNullSafe(r["source"]), "left")
    whole, rank = _copies_and_rank(r["rate"] * f[pref], f[draw], max_copies)
    more = F.coalesce(rank <= r["cut"], F.lit(False)) & (f[size] > 0)
    mix = F.struct(f[size].alias("size"), r["source_size"].alias("source_size"), r["target"].alias("target"), (whole + more.cast("long")).alias("copies"))
    return out.select(*[F.col(f"`{c}`") for c in base.columns], mix.alias("mix"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` repeated as often as the mix takes it."""
    held = unused_name(docs, "mix_before") if "mix" in {c.lower() for c in docs.columns} else None
    source = docs.withColumnRenamed("mix", held) if held else docs
    mixed = mix_sources(source, **options)
    repeated = mixed.select(*[F.col(f"`{c}`") for c in source.columns], F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int"))).alias("copy__")).drop("copy__")
    return repeated.withColumnRenamed(held, "mix") if held else repeated
