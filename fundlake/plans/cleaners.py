"""Dataset cleaners: raw landed table -> (clean table, audit findings).

Each cleaner is one projection over the raw scan (trim, parse, normalise,
flag), a filter for dropped rows and, where a key must be unique, one
keep-first aggregation. Audit findings are aggregate counts over the same
flagged projection; they are separate lazy DataFrames so a caller that only
needs the clean table pays nothing for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import parse_date, parse_month
from fundlake.functions.text import trim_ws
from fundlake.operators.audit import Rule, findings, sample_values, summary, summary_rule, union_all
from fundlake.operators.cleaning import (
    canonical_type,
    changed_by_trim,
    fix_sign_negative,
    in_set,
    keep_first,
    normalize_label,
    positive,
    string_columns,
    strip_columns,
)
from fundlake.operators.profiling import percentiles_of_counts
from fundlake.schemas import clean_columns

# Allowed values of the enumerated columns.
PLANS = ("Direct", "Regular")
CANONICAL_TYPES = ("SIP", "Lumpsum", "Redemption", "Switch")
CITY_TIERS = ("T30", "B30")
KYC_STATUSES = ("Verified", "Pending")
GENDERS = ("Male", "Female", "Other")

# Ranges and tolerances of the validation rules.
MAX_EXPENSE_RATIO = 2.5
MIN_RATING, MAX_RATING = 1, 5
MAX_WEIGHT_TOTAL = 101
AUM_UNIT_TOLERANCE_CRORE = 5000
FOLIO_SUM_TOLERANCE = "0.1"
INCOME_PERCENTILES = (0.01, 0.99)

# Last day of the data the NAV cleaner compares dates against by default.
DEFAULT_AS_OF = dt.date(2025, 12, 31)

TRANSACTION_LABELS = ("transaction_type", "city_tier", "age_group", "gender", "payment_mode", "kyc_status")
UPPER_LABELS = ("transaction_type", "city_tier")


class Cleaned:
    """A clean table together with the audit findings of producing it.

    The audit is built on first use: reports that only need the clean table
    never pay for planning the audit aggregations.
    """

    def __init__(self, name: str, table: DataFrame, audit: Callable[..., DataFrame]):
        self.name = name
        self.table = table
        self._audit_fn = audit
        self._audit: DataFrame | None = None

    @property
    def audit(self) -> DataFrame:
        if self._audit is None:
            self._audit = self._audit_fn()
        return self._audit

    def audit_over(self, stored: DataFrame) -> DataFrame:
        """The audit with counts of kept rows taken from ``stored``, the written clean table.

        A run that has written the table counts what it stored instead of
        evaluating the cleaning plan (and its de-duplication shuffle) again.
        """
        return self._audit_fn(stored)


def _trim_rules(cols: list[str]) -> list[Rule]:
    """Cells that trimming changes, per column; evaluate over the raw rows."""
    return [
        Rule(c, "STRIP_WHITESPACE", F.count_if(changed_by_trim(c)), "{n} cells had blanks or tabs at an end and were trimmed")
        for c in cols
    ]


def row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows of ``before`` and of ``after`` (two one-row aggregates)."""
    return before.agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
        after.agg(F.count(F.lit(1)).alias("rows_after"))
    )


# --- fund_master ----------------------------------------------------------------------------------


def clean_fund_master(raw: DataFrame) -> Cleaned:
    """Trim every string, parse launch dates, keep the first row per scheme code.

    Expense ratios outside 0..2.5, plans other than Direct / Regular and
    negative minimum amounts are reported, never changed.
    """
    strings = string_columns(raw)
    parsed = strip_columns(raw, strings).withColumn("launch_date", parse_date("launch_date"))
    table = keep_first(parsed, ["amfi_code"]).select(*clean_columns("fund_master"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        before = raw.withColumn("_launch", parse_date("launch_date"))
        plan = trim_ws("plan")
        expense = F.col("expense_ratio_pct")
        rules = _trim_rules(strings) + [
            Rule(
                "launch_date",
                "DATE_PARSE_ERROR",
                F.count_if(F.col("launch_date").isNotNull() & F.col("_launch").isNull()),
                "{n} launch dates have no calendar date and became NULL",
            ),
            Rule(
                "expense_ratio_pct",
                "OUTLIER_DETECTED",
                F.count_if(~F.coalesce(expense.between(0, MAX_EXPENSE_RATIO), F.lit(True))),
                "{n} expense ratios lie outside 0 to 2.5 percent",
            ),
            Rule(
                "plan",
                "ENUM_VIOLATION",
                F.count_if(~in_set(plan, PLANS)),
                "{n} plan labels are neither Direct nor Regular",
                sample=sample_values(plan, ~in_set(plan, PLANS)),
            ),
        ]
        first = findings("fund_master", before, rules)
        dedupe = findings(
            "fund_master",
            row_counts(raw, table),
            [
                Rule(
                    "amfi_code",
                    "DROP_DUPLICATE_PK",
                    F.sum(F.col("rows_before") - F.col("rows_after")),
                    "{n} rows repeat an earlier amfi_code and were left out",
                    passed=("UNIQUENESS_CHECK", "no amfi_code occurs on a second row"),
                )
            ],
            first_step=len(rules),
        )
        negatives = findings(
            "fund_master",
            table,
            [
                Rule(c, "NEGATIVE_VALUE", F.count_if(F.col(c) < 0), "{n} values are below zero where a minimum investment is expected")
                for c in ("min_sip_amount", "min_lumpsum_amount")
            ],
            first_step=len(rules) + 1,
        )
        return union_all([first, dedupe, negatives, summary("fund_master", raw, table, len(rules) + 3)])

    return Cleaned("fund_master", table, build_audit)


# --- nav_history ----------------------------------------------------------------------------------


def _nav_flags(raw: DataFrame) -> DataFrame:
    return raw.withColumn("nav_date", parse_date("date")).withColumns(
        {"_date_ok": F.col("nav_date").isNotNull(), "_nav_ok": positive("nav")}
    )


def clean_nav_history(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> Cleaned:
    """Parse dates; drop invalid dates, then NULL or non-positive NAVs; keep the first row per (scheme, day)."""
    flagged = _nav_flags(raw)
    survivors = flagged.where(F.col("_date_ok") & F.col("_nav_ok")).select("amfi_code", "nav_date", "nav", "line_no")
    table = keep_first(survivors, ["amfi_code", "nav_date"]).select(*clean_columns("nav_history"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        # One aggregation over the flagged rows and one over the kept rows,
        # combined as a single row that every finding is read from.
        date_ok, nav_ok = F.col("_date_ok"), F.col("_nav_ok")
        flags = flagged.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(~date_ok).alias("bad_date"),
            F.count_if(date_ok & ~nav_ok).alias("bad_nav"),
            F.count_if(date_ok & nav_ok).alias("survivors"),
        )
        kept = table.agg(F.count(F.lit(1)).alias("kept"), F.count_if(F.col("nav_date") > F.lit(as_of)).alias("future"))
        rules = [
            Rule("date", "DROP_INVALID_DATE", F.sum("bad_date"), "{n} rows left out: date text names no calendar day"),
            Rule("nav", "DROP_INVALID_NAV", F.sum("bad_nav"), "{n} rows left out: NAV missing or not above zero"),
            Rule(
                "amfi_code+date",
                "DROP_DUPLICATE",
                F.sum(F.col("survivors") - F.col("kept")),
                "{n} rows left out: the scheme already has a NAV for that day",
            ),
            Rule("date", "FUTURE_DATE_WARNING", F.sum("future"), "{n} rows stay although their day is later than " + str(as_of)),
            summary_rule(F.sum("rows_in"), F.sum("kept")),
        ]
        return findings("nav_history", flags.crossJoin(kept), rules)

    return Cleaned("nav_history", table, build_audit)


# --- aum_by_fund_house ----------------------------------------------------------------------------


def clean_aum_by_fund_house(raw: DataFrame) -> Cleaned:
    """Parse snapshot dates (bad ones become NULL), trim houses, keep the first row per (date, house)."""
    parsed = raw.withColumns({"snapshot_date": parse_date("date"), "fund_house": trim_ws("fund_house")})
    typed = parsed.select("snapshot_date", "fund_house", "aum_lakh_crore", "aum_crore", "num_schemes", "line_no")
    table = keep_first(typed, ["snapshot_date", "fund_house"]).select(*clean_columns("aum_by_fund_house"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        gap = F.abs(F.col("aum_crore") - F.col("aum_lakh_crore") * F.lit(100000))
        rules = _trim_rules(["fund_house"]) + [
            Rule(
                "aum_crore/aum_lakh_crore",
                "CONSISTENCY_WARNING",
                F.count_if(F.coalesce(gap > AUM_UNIT_TOLERANCE_CRORE, F.lit(False))),
                "{n} rows state two AUM figures more than 5000 crore apart",
                passed=("CONSISTENCY_CHECK", "both AUM figures of every row lie within 5000 crore"),
            ),
        ]
        dedupe = findings(
            "aum_by_fund_house",
            row_counts(typed, table),
            [
                Rule(
                    "date+fund_house",
                    "DROP_DUPLICATE",
                    F.sum(F.col("rows_before") - F.col("rows_after")),
                    "{n} rows left out: the house already has a figure for that day",
                )
            ],
            first_step=len(rules),
        )
        return union_all(
            [findings("aum_by_fund_house", raw, rules), dedupe, summary("aum_by_fund_house", raw, table, len(rules) + 1)]
        )

    return Cleaned("aum_by_fund_house", table, build_audit)


# --- monthly_sip_inflows --------------------------------------------------------------------------


def clean_monthly_sip_inflows(raw: DataFrame) -> Cleaned:
    """Type the month; keep first-year NULL growth (documented) and report negative inflows."""
    table = raw.withColumn("month", parse_month("month")).select(*clean_columns("monthly_sip_inflows"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        rules = [
            Rule(
                "yoy_growth_pct",
                "NULL_DOCUMENTED_BUSINESS_LOGIC",
                F.count_if(F.col("yoy_growth_pct").isNull()),
                "{n} months have no growth figure and stay as they are",
                always=True,
            ),
            Rule(
                "sip_inflow_crore",
                "NEGATIVE_VALUE_ERROR",
                F.count_if(F.col("sip_inflow_crore") < 0),
                "{n} monthly inflows are below zero",
            ),
        ]
        return union_all([findings("monthly_sip_inflows", table, rules), summary("monthly_sip_inflows", raw, table, 2)])

    return Cleaned("monthly_sip_inflows", table, build_audit)


# --- category_inflows -----------------------------------------------------------------------------


def clean_category_inflows(raw: DataFrame) -> Cleaned:
    """Type the month and trim the category; negative flows are legal and kept."""
    table = raw.withColumns({"month": parse_month("month"), "category": trim_ws("category")}).select(
        *clean_columns("category_inflows")
    )

    def build_audit(table: DataFrame = table) -> DataFrame:
        return union_all(
            [
                findings("category_inflows", raw, _trim_rules(["category"])),
                summary("category_inflows", raw, table, 1),
            ]
        )

    return Cleaned("category_inflows", table, build_audit)


# --- industry_folio_count -------------------------------------------------------------------------

FOLIO_PARTS = ("equity_folios_crore", "debt_folios_crore", "hybrid_folios_crore", "others_folios_crore")


def folio_mismatch() -> Column:
    """abs(total - sum of the four classes) > 0.1 in exact decimals; a NULL part passes."""
    parts = F.col(FOLIO_PARTS[0])
    for p in FOLIO_PARTS[1:]:
        parts = parts + F.col(p)
    gap = F.abs(F.col("total_folios_crore") - parts)
    return F.coalesce(gap > F.lit(FOLIO_SUM_TOLERANCE).cast("decimal(2,1)"), F.lit(False))


def clean_industry_folio_count(raw: DataFrame) -> Cleaned:
    """Type the month and check that the four folio classes add up to the total."""
    table = raw.withColumn("month", parse_month("month")).select(*clean_columns("industry_folio_count"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        rules = [
            Rule(
                "total_folios_crore",
                "SUM_MISMATCH_WARNING",
                F.count_if(folio_mismatch()),
                "{n} months whose fund classes sum to another total",
                passed=("INTEGRITY_CHECK", "the fund classes sum to the total in every month"),
            )
        ]
        return union_all([findings("industry_folio_count", table, rules), summary("industry_folio_count", raw, table, 1)])

    return Cleaned("industry_folio_count", table, build_audit)


# --- scheme_performance ---------------------------------------------------------------------------

PERFORMANCE_NAMES = ("scheme_name", "fund_house", "category", "plan")


def clean_scheme_performance(raw: DataFrame) -> Cleaned:
    """Trim the four name columns and repair positive drawdowns; report rating, beta and plan problems."""
    table = raw.withColumns({c: trim_ws(c) for c in PERFORMANCE_NAMES}).withColumn(
        "max_drawdown_pct", fix_sign_negative("max_drawdown_pct")
    ).select(*clean_columns("scheme_performance"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        rating = F.col("morningstar_rating")
        plan = trim_ws("plan")
        rules = _trim_rules(list(PERFORMANCE_NAMES)) + [
            Rule(
                "morningstar_rating",
                "RANGE_VIOLATION",
                F.count_if(~F.coalesce(rating.between(MIN_RATING, MAX_RATING), F.lit(False))),
                "{n} ratings are missing or not from 1 to 5",
            ),
            Rule("beta", "ANOMALY_FLAG", F.count_if(F.col("beta") <= 0), "{n} betas are zero or below"),
            Rule(
                "max_drawdown_pct",
                "SIGN_ERROR",
                F.count_if(F.col("max_drawdown_pct") > 0),
                "{n} drawdowns came without their minus sign, which was added",
            ),
            Rule(
                "plan",
                "ENUM_VIOLATION",
                F.count_if(~in_set(plan, PLANS)),
                "{n} plan labels are neither Direct nor Regular",
                sample=sample_values(plan, ~in_set(plan, PLANS)),
            ),
        ]
        return union_all(
            [findings("scheme_performance", raw, rules), summary("scheme_performance", raw, table, len(rules))]
        )

    return Cleaned("scheme_performance", table, build_audit)


# --- investor_transactions ------------------------------------------------------------------------


def normalize_transactions(raw: DataFrame) -> DataFrame:
    """Typed date, trimmed and title-cased labels, canonical type, upper-case tier; with keep flags.

    Pure per-row projection: batch and streaming ingestion share it.
    """
    # Type and tier are upper-cased after title-casing, which makes the
    # title-casing step a no-op for them: upper(title(x)) == upper(x).
    labels = {c: normalize_label(c) for c in TRANSACTION_LABELS if c not in UPPER_LABELS}
    upper = {"transaction_type": canonical_type(trim_ws("transaction_type")), "city_tier": F.upper(trim_ws("city_tier"))}
    out = raw.withColumns({"transaction_date": parse_date("transaction_date"), **labels, **upper})
    return out.withColumns(
        {"_date_ok": F.col("transaction_date").isNotNull(), "_amount_ok": positive("amount_inr")}
    )


def kept_transactions(normalized: DataFrame) -> DataFrame:
    """Rows of a normalised frame that survive cleaning, in the clean column order."""
    return normalized.where(F.col("_date_ok") & F.col("_amount_ok")).select(*clean_columns("investor_transactions"))


def income_bounds(kept: DataFrame, percentiles: tuple[float, float] = INCOME_PERCENTILES) -> DataFrame:
    """One row: exact interpolated percentile bounds of non-NULL incomes, and rows outside them.

    Both come from the row counts per distinct income. The bounds are a
    one-row aggregate; combining that single row with the counts is the only
    cross join.
    """
    counts = (
        kept.where(F.col("annual_income_lakh").isNotNull())
        .groupBy(F.col("annual_income_lakh").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = percentiles_of_counts(counts, percentiles).select(
        F.col("bounds")[0].alias("lower_bound"), F.col("bounds")[1].alias("upper_bound")
    )
    income = F.col("value").cast("double")
    outside = (income < F.col("lower_bound")) | (income > F.col("upper_bound"))
    return counts.crossJoin(F.broadcast(bounds)).agg(
        F.max("lower_bound").alias("lower_bound"),
        F.max("upper_bound").alias("upper_bound"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("long").alias("flagged_rows"),
    )


def clean_investor_transactions(raw: DataFrame) -> Cleaned:
    """Parse dates, normalise labels, canonicalise types, drop invalid dates and non-positive amounts.

    Repeated rows are kept. Unknown types, tiers and KYC values and income
    outliers are reported, never dropped.
    """
    normalized = normalize_transactions(raw)
    table = kept_transactions(normalized)

    def build_audit(table: DataFrame = table) -> DataFrame:
        date_ok, amount_ok = F.col("_date_ok"), F.col("_amount_ok")
        kept = date_ok & amount_ok
        ttype, tier, kyc = F.col("transaction_type"), F.col("city_tier"), F.col("kyc_status")
        rules = [
            Rule("transaction_date", "DROP_INVALID_DATE", F.count_if(~date_ok), "{n} rows left out: transaction date names no calendar day"),
            Rule(
                "transaction_type",
                "ENUM_VIOLATION",
                F.count_if(date_ok & ~in_set(ttype, CANONICAL_TYPES)),
                "{n} rows have a transaction type outside the known ones",
                sample=sample_values(ttype, date_ok & ~in_set(ttype, CANONICAL_TYPES)),
            ),
            Rule(
                "amount_inr",
                "DROP_NON_POSITIVE",
                F.count_if(date_ok & ~amount_ok),
                "{n} rows left out: amount missing or not above zero",
            ),
            Rule(
                "city_tier",
                "ENUM_VIOLATION",
                F.count_if(kept & ~in_set(tier, CITY_TIERS)),
                "{n} rows have a city tier other than T30 and B30",
                sample=sample_values(tier, kept & ~in_set(tier, CITY_TIERS)),
            ),
            Rule(
                "kyc_status",
                "ENUM_VIOLATION",
                F.count_if(kept & ~in_set(kyc, KYC_STATUSES)),
                "{n} rows have a KYC status outside the known ones",
                sample=sample_values(kyc, kept & ~in_set(kyc, KYC_STATUSES)),
            ),
        ]
        outliers = income_bounds(table).select(
            F.lit("investor_transactions").alias("dataset"),
            F.lit("annual_income_lakh").alias("column"),
            F.lit("OUTLIER_FLAGGED").alias("action"),
            F.format_string(
                "%d rows stay with an income below %s or above %s, the outer percentiles",
                "flagged_rows",
                F.col("lower_bound").cast("string"),
                F.col("upper_bound").cast("string"),
            ).alias("details"),
            F.col("flagged_rows").alias("rows_affected"),
            F.lit(len(rules)).alias("step"),
        ).where("rows_affected > 0")
        # The summary is counted in the same aggregation as the other findings.
        with_summary = rules + [summary_rule(F.count(F.lit(1)), F.count_if(kept), step=len(rules) + 1)]
        return union_all([findings("investor_transactions", normalized, with_summary), outliers])

    return Cleaned("investor_transactions", table, build_audit)


# --- portfolio_holdings ---------------------------------------------------------------------------


def overweight_funds(table: DataFrame, limit: float = MAX_WEIGHT_TOTAL, by_date: bool = False) -> DataFrame:
    """Schemes whose weights add up to more than ``limit`` (all dates together unless ``by_date``)."""
    keys = ["amfi_code", "portfolio_date"] if by_date else ["amfi_code"]
    return (
        table.groupBy(*keys)
        .agg(F.sum("weight_pct").alias("total_weight_pct"))
        .where(F.col("total_weight_pct") > limit)
    )


def clean_portfolio_holdings(raw: DataFrame) -> Cleaned:
    """Parse dates (bad ones become NULL), trim strings, upper-case symbols; report weight problems."""
    strings = [c for c in string_columns(raw) if c != "portfolio_date"]
    table = (
        strip_columns(raw, strings)
        .withColumns({"portfolio_date": parse_date("portfolio_date"), "stock_symbol": F.upper(trim_ws("stock_symbol"))})
        .select(*clean_columns("portfolio_holdings"))
    )

    def build_audit(table: DataFrame = table) -> DataFrame:
        weight = F.col("weight_pct")
        rules = _trim_rules(strings) + [
            Rule(
                "weight_pct",
                "RANGE_VIOLATION",
                F.count_if(~F.coalesce(weight.between(0, 100), F.lit(False))),
                "{n} weights are missing or not from 0 to 100",
            )
        ]
        overweight = findings(
            "portfolio_holdings",
            overweight_funds(table),
            [Rule("weight_pct", "PORTFOLIO_OVERWEIGHT", F.count(F.lit(1)), "{n} schemes hold more than 101 percent, all dates added up")],
            first_step=len(rules),
        )
        return union_all(
            [
                findings("portfolio_holdings", raw, rules),
                overweight,
                summary("portfolio_holdings", raw, table, len(rules) + 1),
            ]
        )

    return Cleaned("portfolio_holdings", table, build_audit)


# --- benchmark_indices ----------------------------------------------------------------------------


def clean_benchmark_indices(raw: DataFrame) -> Cleaned:
    """Parse dates, trim names, drop invalid dates, keep the first close per (day, index).

    Non-positive closes are reported but kept.
    """
    flagged = raw.withColumns({"index_date": parse_date("date"), "index_name": trim_ws("index_name")})
    survivors = flagged.where(F.col("index_date").isNotNull()).select(
        "index_date", "index_name", "close_value", "line_no"
    )
    table = keep_first(survivors, ["index_date", "index_name"]).select(*clean_columns("benchmark_indices"))

    def build_audit(table: DataFrame = table) -> DataFrame:
        drops = findings(
            "benchmark_indices",
            flagged,
            [
                Rule("date", "DROP_INVALID_DATE", F.count_if(F.col("index_date").isNull()), "{n} rows left out: index date names no calendar day"),
                Rule(
                    "close_value",
                    "NON_POSITIVE_CLOSE",
                    F.count_if(F.col("index_date").isNotNull() & (F.col("close_value") <= 0)),
                    "{n} rows stay with a close of zero or below",
                ),
            ],
        )
        dedupe = findings(
            "benchmark_indices",
            row_counts(survivors, table),
            [
                Rule(
                    "index_date,index_name",
                    "DROP_DUPLICATE",
                    F.sum(F.col("rows_before") - F.col("rows_after")),
                    "{n} rows left out: the index already has a close for that day",
                )
            ],
            first_step=2,
        )
        return union_all([drops, dedupe, summary("benchmark_indices", raw, table, 3)])

    return Cleaned("benchmark_indices", table, build_audit)


CLEANERS = {
    "fund_master": clean_fund_master,
    "nav_history": clean_nav_history,
    "aum_by_fund_house": clean_aum_by_fund_house,
    "monthly_sip_inflows": clean_monthly_sip_inflows,
    "category_inflows": clean_category_inflows,
    "industry_folio_count": clean_industry_folio_count,
    "scheme_performance": clean_scheme_performance,
    "investor_transactions": clean_investor_transactions,
    "portfolio_holdings": clean_portfolio_holdings,
    "benchmark_indices": clean_benchmark_indices,
}
