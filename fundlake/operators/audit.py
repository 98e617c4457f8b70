"""Audit trail of data-quality findings.

A rule is an aggregate count over a flagged frame. All rules of one stage
are evaluated in a single aggregation (one scan, partial aggregation on every
partition, a one-row final), then turned into audit rows with ``inline``.
Nothing is collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("dataset", "column", "action", "details", "rows_affected", "step")


@dataclass(frozen=True)
class Rule:
    """One audit finding.

    ``count`` is an aggregate expression. ``details`` may hold ``{n}`` for the
    count. By default a finding is recorded only when its count is positive;
    ``always=True`` records it regardless, and ``passed=(action, details)``
    records that pass entry instead when the count is zero.
    ``sample`` is an optional aggregate giving a short text of example values.
    ``extra`` names further aggregates that ``details`` may cite as ``{name}``.
    ``step`` fixes the finding's place in the cleaner's step order; by default
    it follows the rule's position.
    """

    column: str
    action: str
    count: Column
    details: str
    always: bool = False
    passed: tuple[str, str] | None = None
    sample: Column | None = None
    extra: tuple[tuple[str, Column], ...] = ()
    step: int | None = None


def _details(template: str, values: dict[str, Column]) -> Column:
    parts: list[Column] = []
    for i, piece in enumerate(re.split(r"\{(\w+)\}", template)):
        parts.append(F.lit(piece) if i % 2 == 0 else values[piece].cast("string"))
    return F.concat(*parts)


def findings(dataset: str, frame: DataFrame, rules: Sequence[Rule], first_step: int = 0) -> DataFrame:
    """Evaluate ``rules`` over ``frame`` in one aggregation; one audit row per recorded finding."""
    aggs = []
    for i, rule in enumerate(rules):
        aggs.append(F.coalesce(rule.count.cast("long"), F.lit(0).cast("long")).alias(f"n{i}"))
        if rule.sample is not None:
            aggs.append(rule.sample.alias(f"s{i}"))
        aggs.extend(expr.alias(f"x{i}_{name}") for name, expr in rule.extra)
    totals = frame.agg(*aggs)
    records = []
    for i, rule in enumerate(rules):
        n = F.col(f"n{i}")
        details = _details(rule.details, {"n": n, **{name: F.col(f"x{i}_{name}") for name, _ in rule.extra}})
        if rule.sample is not None:
            details = F.when(
                F.col(f"s{i}").isNotNull(), F.concat(details, F.lit(" (e.g. "), F.col(f"s{i}"), F.lit(")"))
            ).otherwise(details)
        action = F.lit(rule.action)
        keep = F.lit(True) if rule.always else n > 0
        if rule.passed is not None:
            action = F.when(n > 0, F.lit(rule.action)).otherwise(F.lit(rule.passed[0]))
            details = F.when(n > 0, details).otherwise(F.lit(rule.passed[1]))
            keep = F.lit(True)
        records.append(
            F.struct(
                F.lit(rule.column).alias("column"),
                action.alias("action"),
                details.alias("details"),
                n.alias("rows_affected"),
                F.lit(first_step + i if rule.step is None else rule.step).alias("step"),
                keep.alias("keep"),
            )
        )
    return (
        totals.select(F.inline(F.array(*records)))
        .where("keep")
        .select(F.lit(dataset).alias("dataset"), "column", "action", "details", "rows_affected", "step")
    )


def summary_rule(rows_in: Column, rows_out: Column, step: int | None = None) -> Rule:
    """The SUMMARY finding from two aggregates of the frame the other rules run on."""
    return Rule(
        "*",
        "SUMMARY",
        rows_in - rows_out,
        "{rows_out} of {rows_in} rows are in the clean table",
        always=True,
        extra=(("rows_in", rows_in), ("rows_out", rows_out)),
        step=step,
    )


def summary(dataset: str, raw: DataFrame, clean: DataFrame, step: int) -> DataFrame:
    """The per-dataset SUMMARY record: rows in, rows out, rows removed."""
    rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = clean.agg(F.count(F.lit(1)).alias("rows_out"))
    return rows_in.crossJoin(rows_out).select(
        F.lit(dataset).alias("dataset"),
        F.lit("*").alias("column"),
        F.lit("SUMMARY").alias("action"),
        F.format_string("%d of %d rows are in the clean table", "rows_out", "rows_in").alias(
            "details"
        ),
        (F.col("rows_in") - F.col("rows_out")).alias("rows_affected"),
        F.lit(step).alias("step"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sample_values(value: Column, bad: Column) -> Column:
    """A bounded example of offending values: the smallest and largest, quoted."""
    v = F.when(bad, F.coalesce(value, F.lit("NULL")))
    lo, hi = F.min(v), F.max(v)
    return F.when(lo == hi, F.concat(F.lit("'"), lo, F.lit("'"))).otherwise(
        F.concat(F.lit("'"), lo, F.lit("' .. '"), hi, F.lit("'"))
    )
