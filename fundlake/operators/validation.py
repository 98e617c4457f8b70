"""Cross-table and contract validation: referential integrity, key coverage, load contracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.audit import union_all


def orphan_codes(child: DataFrame, parent: DataFrame, key: str = "amfi_code") -> DataFrame:
    """One row: distinct ``key`` values of ``child`` missing from ``parent``.

    The anti join runs first (the parent's key set is dimension-sized), and the
    distinct count is aggregated partially on every partition, so the child
    is never shuffled whole.
    """
    parent_keys = parent.select(key).distinct()
    return child.select(key).join(parent_keys, key, "left_anti").agg(F.count_distinct(key).alias("orphan_codes"))


def referential_integrity_report(parent: DataFrame, children: Mapping[str, DataFrame], key: str = "amfi_code") -> DataFrame:
    """Per child table: orphan key count and PASS / FAIL status."""
    rows = [
        orphan_codes(df, parent, key).select(
            F.lit(name).alias("child"),
            "orphan_codes",
            F.when(F.col("orphan_codes") == 0, "REFERENTIAL_INTEGRITY_PASS")
            .otherwise("REFERENTIAL_INTEGRITY_FAIL")
            .alias("status"),
        )
        for name, df in children.items()
    ]
    return union_all(rows)


def missing_children(parent: DataFrame, child: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Parent rows with no row at all in ``child`` (e.g. schemes without any NAV)."""
    child_keys = child.select(key).distinct()
    return parent.join(child_keys, key, "left_anti")


def key_coverage_counts(parent: DataFrame, child: DataFrame, key: str = "amfi_code") -> DataFrame:
    """One row: distinct keys in parent and in child."""
    return parent.agg(F.count_distinct(key).alias("parent_codes")).crossJoin(
        child.agg(F.count_distinct(key).alias("child_codes"))
    )


@dataclass(frozen=True)
class ContractRule:
    """A named row rule: ``failed`` is true when the row breaks it."""

    name: str
    failed: Column


def not_null(col: str) -> ContractRule:
    return ContractRule(f"not_null_{col}", F.col(col).isNull())


def check(name: str, ok: Column) -> ContractRule:
    """A CHECK rule: fails only when ``ok`` is false; NULL passes."""
    return ContractRule(name, ~F.coalesce(ok, F.lit(True)))


def max_length(name: str, col: str, n: int) -> ContractRule:
    """Text no longer than ``n`` characters (NULL passes)."""
    return check(name, F.length(col) <= n)


def fits_decimal(name: str, col: str, precision: int, scale: int) -> ContractRule:
    """A number that a ``decimal(precision, scale)`` column stores without overflow (NULL passes)."""
    return ContractRule(name, F.col(col).isNotNull() & F.col(col).try_cast(f"decimal({precision},{scale})").isNull())


def failed_rules(rules: Sequence[ContractRule]) -> Column:
    """Sorted names of the rules a row breaks (empty array when none)."""
    names = F.array(*[F.when(r.failed, F.lit(r.name)) for r in rules])
    return F.array_sort(F.array_compact(names))


def flag_rows(
    df: DataFrame,
    rules: Sequence[ContractRule],
    references: Mapping[str, tuple[str, DataFrame, str]] | None = None,
    unique: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """All rows with ``failed_rules``, the sorted names of the rules each breaks.

    ``references`` maps a rule name to (column, parent table, parent key): a
    foreign-key rule that passes on NULL. The parent key set is joined once
    (left outer, dimension-sized) and marked per row.

    ``unique`` maps a rule name to key columns that must not repeat: every row
    of a repeated key breaks it. Repeats are counted by an aggregation per key
    (combined map-side) and joined back, so a hot key is never sorted in one
    task the way a per-key window would.
    """
    flagged = df
    all_rules = list(rules)
    for name, keys in (unique or {}).items():
        marker = f"_dup_{name}"
        repeated = (
            df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
            .withColumn(marker, F.lit(True))
        )
        on = [flagged[k].eqNullSafe(repeated[k]) for k in keys]
        flagged = flagged.join(repeated, on, "left").select(flagged["*"], repeated[marker])
        all_rules.append(ContractRule(name, F.col(marker).isNotNull()))
    for name, (col, parent, pkey) in (references or {}).items():
        marker = f"_ref_{name}"
        keys = parent.select(F.col(pkey).alias(col)).distinct().withColumn(marker, F.lit(True))
        flagged = flagged.join(keys, col, "left")
        all_rules.append(ContractRule(name, F.col(col).isNotNull() & F.col(marker).isNull()))
    flagged = flagged.withColumn("failed_rules", failed_rules(all_rules))
    return flagged.select(*df.columns, "failed_rules")


def enforce_contract(
    df: DataFrame,
    rules: Sequence[ContractRule],
    references: Mapping[str, tuple[str, DataFrame, str]] | None = None,
    unique: Mapping[str, Sequence[str]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing, quarantined-with-``failed_rules``); see :func:`flag_rows`."""
    flagged = flag_rows(df, rules, references, unique)
    passing = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = flagged.where(F.size("failed_rules") > 0)
    return passing, quarantined
