"""What each target table demands of its rows: required values, ranges, allowed labels, lengths and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.validation import ContractRule, check, max_length, not_null
from fundlake.plans.cleaners import CANONICAL_TYPES, CITY_TIERS, GENDERS, KYC_STATUSES, MAX_EXPENSE_RATIO, PLANS


@dataclass(frozen=True)
class Target:
    """Demands on the rows of one table; apart from ``required``, NULL passes.

    ``between`` holds inclusive limits, either of which may be None.
    ``of_fund`` says that ``amfi_code`` names a registered scheme.
    """

    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    between: Mapping[str, tuple[float | None, float | None]] = field(default_factory=dict)
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    longest: Mapping[str, int] = field(default_factory=dict)
    of_fund: bool = False


TARGETS = {
    "fund_master": Target(
        required=("amfi_code", "fund_house", "scheme_name", "category", "sub_category", "plan", "expense_ratio_pct",
                  "min_sip_amount", "min_lumpsum_amount", "risk_category"),
        key=("amfi_code",),
        positive=("min_sip_amount", "min_lumpsum_amount"),
        between={"expense_ratio_pct": (0, MAX_EXPENSE_RATIO), "exit_load_pct": (0, 5)},
        labels={"plan": PLANS},
        longest={"fund_house": 200, "scheme_name": 500, "category": 100, "sub_category": 100, "benchmark": 200,
                 "fund_manager": 300, "risk_category": 50, "sebi_category_code": 20},
    ),
    "nav_history": Target(
        required=("amfi_code", "nav_date", "nav"), key=("amfi_code", "nav_date"), positive=("nav",), of_fund=True,
    ),
    "scheme_performance": Target(
        required=("amfi_code",),
        key=("amfi_code",),
        between={"max_drawdown_pct": (None, 0), "morningstar_rating": (1, 5)},
        longest={"risk_grade": 50},
        of_fund=True,
    ),
    "investor_transactions": Target(
        required=("investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr"),
        positive=("amount_inr",),
        between={"annual_income_lakh": (0, None)},
        labels={"transaction_type": CANONICAL_TYPES, "city_tier": CITY_TIERS, "gender": GENDERS, "kyc_status": KYC_STATUSES},
        longest={"investor_id": 20},
        of_fund=True,
    ),
    "portfolio_holdings": Target(
        required=("amfi_code", "stock_symbol", "stock_name", "weight_pct", "portfolio_date"),
        key=("amfi_code", "stock_symbol", "portfolio_date"),
        positive=("current_price_inr",),
        between={"weight_pct": (0, 100)},
        longest={"stock_symbol": 20, "stock_name": 300, "sector": 100},
        of_fund=True,
    ),
    "aum_by_fund_house": Target(
        required=("snapshot_date", "fund_house", "aum_crore"),
        key=("snapshot_date", "fund_house"),
        between={"aum_crore": (0, None), "num_schemes": (0, None)},
        longest={"fund_house": 200},
    ),
    "monthly_sip_inflows": Target(
        required=("month", "sip_inflow_crore"), key=("month",), between={"sip_inflow_crore": (0, None)},
    ),
    "category_inflows": Target(
        required=("month", "category", "net_inflow_crore"), key=("month", "category"), longest={"category": 100},
    ),
    "industry_folio_count": Target(required=("month", "total_folios_crore"), key=("month",)),
    "benchmark_indices": Target(
        required=("index_date", "index_name", "close_value"),
        key=("index_date", "index_name"),
        positive=("close_value",),
        longest={"index_name": 100},
    ),
}

# Rule names that readers of the transaction quarantine know, where they differ from column and kind.
SHORT_NAMES = {
    "transaction_type_enum": "type_enum",
    "amount_inr_positive": "amount_positive",
    "city_tier_enum": "tier_enum",
    "kyc_status_enum": "kyc_enum",
    "annual_income_lakh_range": "income_non_negative",
}


def target_contract(name: str, funds: DataFrame | None = None) -> tuple[list[ContractRule], dict, dict]:
    """Row rules, references and unique keys of a target table, as ``enforce_contract`` takes them.

    ``funds`` is the table of registered schemes; without it references are not checked.
    """
    target = TARGETS[name]

    def rule(column: str, kind: str, ok) -> ContractRule:
        return check(SHORT_NAMES.get(f"{column}_{kind}", f"{column}_{kind}"), ok)

    rules = [not_null(c) for c in target.required]
    rules += [rule(c, "positive", F.col(c) > 0) for c in target.positive]
    for c, (low, high) in target.between.items():
        limits = [F.col(c) >= low] if low is not None else []
        limits += [F.col(c) <= high] if high is not None else []
        rules.append(rule(c, "range", limits[0] if len(limits) == 1 else limits[0] & limits[1]))
    rules += [rule(c, "enum", F.col(c).isin(*allowed)) for c, allowed in target.labels.items()]
    rules += [max_length(f"{c}_length", c, n) for c, n in target.longest.items()]
    references = {"fund_exists": ("amfi_code", funds, "amfi_code")} if target.of_fund and funds is not None else {}
    return rules, references, {"unique_key": target.key} if target.key else {}
