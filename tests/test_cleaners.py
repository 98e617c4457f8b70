"""Each cleaner on small hand-built raw rows, with one dirty row per rule."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from fundlake.plans.cleaners import (
    clean_aum_by_fund_house,
    clean_benchmark_indices,
    clean_fund_master,
    clean_industry_folio_count,
    clean_investor_transactions,
    clean_monthly_sip_inflows,
    clean_nav_history,
    clean_portfolio_holdings,
    clean_scheme_performance,
    income_bounds,
)

TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def audit_counts(cleaned):
    return {(r["column"], r["action"]): r["rows_affected"] for r in cleaned.audit.collect()}


def fm_row(code, line, plan="Direct", expense="1.00", launch="2020-01-15", sip=500, lump=1000, house="House A"):
    return (code, house, f"Scheme {code}", "Equity", "Large Cap", plan, launch, "NIFTY 50",
            D(expense) if expense is not None else None, D("1.00"), sip, lump, "Manager", "High", "EQ-LC", line)


def test_fund_master_keeps_first_line_and_reports_every_rule(raw):
    rows = [
        fm_row(1, 1, plan=" Direct\t", house="  House A"),
        fm_row(1, 2, plan="Regular"),  # later copy of code 1 with other values
        fm_row(2, 3, plan="Growth", expense="2.51", launch="31-13-2024", sip=-5),
        fm_row(3, 4, plan=None, expense=None, launch=None),
        fm_row(4, 5, expense="2.50", launch="15-08-2019"),
    ]
    cleaned = clean_fund_master(raw("fund_master", rows))
    table = {r["amfi_code"]: r for r in cleaned.table.collect()}
    assert sorted(table) == [1, 2, 3, 4]
    assert table[1]["plan"] == "Direct" and table[1]["fund_house"] == "House A"
    assert table[2]["launch_date"] is None and table[4]["launch_date"] == dt.date(2019, 8, 15)
    assert table[2]["plan"] == "Growth" and table[2]["min_sip_amount"] == -5
    counts = audit_counts(cleaned)
    assert counts[("plan", "STRIP_WHITESPACE")] == 1
    assert counts[("fund_house", "STRIP_WHITESPACE")] == 1
    assert counts[("launch_date", "DATE_PARSE_ERROR")] == 1
    assert counts[("expense_ratio_pct", "OUTLIER_DETECTED")] == 1
    assert counts[("plan", "ENUM_VIOLATION")] == 2
    assert counts[("amfi_code", "DROP_DUPLICATE_PK")] == 1
    assert counts[("min_sip_amount", "NEGATIVE_VALUE")] == 1
    assert counts[("*", "SUMMARY")] == 1


def test_fund_master_without_repeats_passes_uniqueness(raw):
    cleaned = clean_fund_master(raw("fund_master", [fm_row(1, 1), fm_row(2, 2)]))
    counts = audit_counts(cleaned)
    assert counts[("amfi_code", "UNIQUENESS_CHECK")] == 0
    assert ("amfi_code", "DROP_DUPLICATE_PK") not in counts


def test_nav_drops_bad_rows_before_keeping_the_first(raw):
    rows = [
        (1, "2024-01-02", D("-1"), 1),  # invalid NAV first: must not win the key
        (1, "2024-01-02", D("10"), 2),
        (1, "02-01-2024", D("11"), 3),  # same day, day-first text
        (1, "2024-01-03", D("0"), 4),
        (1, "2024-01-04", None, 5),
        (1, "2024-02-31", D("5"), 6),
        (1, "junk", D("5"), 7),
        (1, "2024-01-05", D("0.0001"), 8),
        (2, "2026-03-01", D("7"), 9),
    ]
    cleaned = clean_nav_history(raw("nav_history", rows))
    got = sorted((r["amfi_code"], r["nav_date"], r["nav"]) for r in cleaned.table.collect())
    assert got == [
        (1, dt.date(2024, 1, 2), D("10.0000")),
        (1, dt.date(2024, 1, 5), D("0.0001")),
        (2, dt.date(2026, 3, 1), D("7.0000")),
    ]
    counts = audit_counts(cleaned)
    assert counts[("date", "DROP_INVALID_DATE")] == 2
    assert counts[("nav", "DROP_INVALID_NAV")] == 3
    assert counts[("amfi_code+date", "DROP_DUPLICATE")] == 1
    assert counts[("date", "FUTURE_DATE_WARNING")] == 1
    assert counts[("*", "SUMMARY")] == 6


def tx_row(date="2024-01-02", ttype="SIP", amount="100.00", tier="T30", kyc="Verified", income="10.00",
           mode="UPI", gender="Male", age="26-35", investor="I1", code=100):
    return (investor, date, code, ttype, D(amount) if amount is not None else None, "State", "City", tier, age,
            gender, D(income) if income is not None else None, mode, kyc, TS)


def test_transactions_normalise_labels_and_keep_repeats(raw):
    rows = [
        tx_row(ttype=" sip ", mode="NetBanking", gender=" female "),
        tx_row(ttype="LUMPSUM", mode="net-banking", tier="b30 "),
        tx_row(ttype="bonus", mode="UPI"),
        tx_row(ttype="\tRedemption", tier="Metro", kyc="Rejected"),
        tx_row(),
        tx_row(),  # exact repeat, kept
        tx_row(date="31-12-2023", ttype=None),
        tx_row(date="N/A"),
        tx_row(amount="0"),
        tx_row(amount=None, ttype="bonus"),
        tx_row(amount="-5"),
    ]
    cleaned = clean_investor_transactions(raw("investor_transactions", rows))
    table = cleaned.table.collect()
    assert len(table) == 7
    assert [r["transaction_type"] for r in table[:4]] == ["SIP", "Lumpsum", "BONUS", "Redemption"]
    assert [r["payment_mode"] for r in table[:3]] == ["Netbanking", "Net-Banking", "Upi"]
    assert table[0]["gender"] == "Female" and table[1]["city_tier"] == "B30" and table[3]["city_tier"] == "METRO"
    assert table[6]["transaction_date"] == dt.date(2023, 12, 31) and table[6]["transaction_type"] is None
    counts = audit_counts(cleaned)
    assert counts[("transaction_date", "DROP_INVALID_DATE")] == 1
    assert counts[("transaction_type", "ENUM_VIOLATION")] == 3  # BONUS twice (one later dropped) and NULL
    assert counts[("amount_inr", "DROP_NON_POSITIVE")] == 3
    assert counts[("city_tier", "ENUM_VIOLATION")] == 1
    assert counts[("kyc_status", "ENUM_VIOLATION")] == 1
    assert counts[("*", "SUMMARY")] == 4


def test_income_bounds_interpolate_and_only_flag(raw):
    rows = [tx_row(income=v) for v in ("1", "2", "3", "10")] + [tx_row(income=None)]
    cleaned = clean_investor_transactions(raw("investor_transactions", rows))
    bounds = income_bounds(cleaned.table).first()
    assert abs(bounds["lower_bound"] - 1.03) < 1e-9 and abs(bounds["upper_bound"] - 9.79) < 1e-9
    assert bounds["flagged_rows"] == 2
    assert cleaned.table.count() == 5
    assert audit_counts(cleaned)[("annual_income_lakh", "OUTLIER_FLAGGED")] == 2


def test_scheme_performance_repairs_drawdown_and_reports(raw):
    def sp(code, drawdown, rating, beta, plan):
        return (code, f" Scheme {code}", "House", "Large Cap", plan, D("10"), D("12"), D("14"), D("11"), D("1"),
                D(beta), D("1.1"), D("1.2"), D("15"), D(drawdown) if drawdown is not None else None, D("100"),
                D("1.0"), rating, "Low")

    rows = [sp(1, "12.5", 0, "0.9", "Direct"), sp(1, "0", 5, "-0.1", "Regular"), sp(2, "-3", None, "1.0", "dir"),
            sp(3, None, 6, "0", None)]
    cleaned = clean_scheme_performance(raw("scheme_performance", rows))
    table = cleaned.table.collect()
    assert len(table) == 4
    assert [r["max_drawdown_pct"] for r in table] == [D("-12.50"), D("0.00"), D("-3.00"), None]
    assert table[0]["scheme_name"] == "Scheme 1"
    counts = audit_counts(cleaned)
    assert counts[("max_drawdown_pct", "SIGN_ERROR")] == 1
    assert counts[("morningstar_rating", "RANGE_VIOLATION")] == 3
    assert counts[("beta", "ANOMALY_FLAG")] == 2
    assert counts[("plan", "ENUM_VIOLATION")] == 2


def test_aum_consistency_boundary_and_dedupe(raw):
    rows = [
        ("2024-03-31", " House A", D("1.0000"), D("105000.00"), 10, 1),  # gap exactly 5000 passes
        ("2024-03-31", "House A", D("1.0000"), D("100000.00"), 10, 2),  # repeat after trimming
        ("2024-03-31", "House B", D("1.0000"), D("105000.01"), 10, 3),  # gap above 5000
        ("bad", "House C", None, D("0.00"), 1, 4),
        ("bad", "House C", None, D("1.00"), 1, 5),  # NULL dates compare equal
    ]
    cleaned = clean_aum_by_fund_house(raw("aum_by_fund_house", rows))
    table = sorted(cleaned.table.collect(), key=lambda r: r["fund_house"])
    assert [(r["fund_house"], r["aum_crore"]) for r in table] == [
        ("House A", D("105000.00")), ("House B", D("105000.01")), ("House C", D("0.00"))]
    counts = audit_counts(cleaned)
    assert counts[("aum_crore/aum_lakh_crore", "CONSISTENCY_WARNING")] == 1
    assert counts[("date+fund_house", "DROP_DUPLICATE")] == 2


def test_folio_sum_boundary_and_null_part(raw):
    rows = [
        ("2024-01", D("10.1000"), D("4"), D("3"), D("2"), D("1")),  # gap exactly 0.1
        ("2024-02", D("10.1001"), D("4"), D("3"), D("2"), D("1")),
        ("2024-03", D("99"), None, D("3"), D("2"), D("1")),
    ]
    cleaned = clean_industry_folio_count(raw("industry_folio_count", rows))
    assert cleaned.table.count() == 3
    assert audit_counts(cleaned)[("total_folios_crore", "SUM_MISMATCH_WARNING")] == 1
    ok = clean_industry_folio_count(raw("industry_folio_count", rows[:1]))
    assert audit_counts(ok)[("total_folios_crore", "INTEGRITY_CHECK")] == 0


def test_sip_months_and_documented_nulls(raw):
    rows = [(" 2021-08", D("-1"), None, None, None, None), ("2022-08", D("5"), None, None, None, D("20.31")),
            ("Aug-22", D("5"), None, None, None, None)]
    cleaned = clean_monthly_sip_inflows(raw("monthly_sip_inflows", rows))
    assert [r["month"] for r in cleaned.table.collect()] == [dt.date(2021, 8, 1), dt.date(2022, 8, 1), None]
    counts = audit_counts(cleaned)
    assert counts[("yoy_growth_pct", "NULL_DOCUMENTED_BUSINESS_LOGIC")] == 2
    assert counts[("sip_inflow_crore", "NEGATIVE_VALUE_ERROR")] == 1


def test_holdings_upper_symbols_and_overweight_total_of_101_passes(raw):
    rows = [
        (1, " infy ", "Infosys", "IT", D("60.00"), D("1"), D("1"), "2024-03-31", 1),
        (1, "TCS", "TCS", "IT", D("41.00"), D("1"), D("1"), "2024-03-31", 2),
        (2, "TCS", "TCS", "IT", D("101.00"), D("1"), D("1"), "31-03-2024", 3),
        (2, "HDFC", "HDFC", None, D("0.01"), D("1"), D("1"), "junk", 4),
        (3, "X", "X", "IT", None, None, None, "2024-03-31", 5),
    ]
    cleaned = clean_portfolio_holdings(raw("portfolio_holdings", rows))
    table = cleaned.table.collect()
    assert [r["stock_symbol"] for r in table] == ["INFY", "TCS", "TCS", "HDFC", "X"]
    assert table[2]["portfolio_date"] == dt.date(2024, 3, 31) and table[3]["portfolio_date"] is None
    counts = audit_counts(cleaned)
    assert counts[("weight_pct", "RANGE_VIOLATION")] == 2
    assert counts[("weight_pct", "PORTFOLIO_OVERWEIGHT")] == 1


def test_benchmark_drops_bad_dates_keeps_non_positive_closes(raw):
    rows = [("2024-01-02", " NIFTY 50", D("-1"), 1), ("2024-01-02", "NIFTY 50", D("100"), 2),
            ("junk", "NIFTY 50", D("100"), 3), ("03-01-2024", "NIFTY 50", D("101"), 4)]
    cleaned = clean_benchmark_indices(raw("benchmark_indices", rows))
    got = sorted((r["index_date"], r["close_value"]) for r in cleaned.table.collect())
    assert got == [(dt.date(2024, 1, 2), D("-1.0000")), (dt.date(2024, 1, 3), D("101.0000"))]
    counts = audit_counts(cleaned)
    assert counts[("date", "DROP_INVALID_DATE")] == 1
    assert counts[("close_value", "NON_POSITIVE_CLOSE")] == 1
    assert counts[("index_date,index_name", "DROP_DUPLICATE")] == 1


def test_cleaning_is_idempotent_and_rows_add_up(spark, data_dir):
    from fundlake.plans.catalog import Landing

    land = Landing(spark, f"{data_dir}/odd")
    for name in ("investor_transactions", "nav_history", "fund_master"):
        cleaned = land.cleaned(name)
        summary = [r for r in cleaned.audit.collect() if r["action"] == "SUMMARY"][0]
        assert land.raw(name).count() - cleaned.table.count() == summary["rows_affected"]
    tx = land.clean("investor_transactions")
    again = clean_investor_transactions(
        tx.withColumn("transaction_date", tx["transaction_date"].cast("string"))
    ).table
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, tx.collect()))


def test_aum_reports_trimmed_house_names(raw):
    rows = [("2024-03-31", " House A", None, D("1.00"), 1, 1), ("2024-03-31", "House B\t", None, D("1.00"), 1, 2)]
    counts = audit_counts(clean_aum_by_fund_house(raw("aum_by_fund_house", rows)))
    assert counts[("fund_house", "STRIP_WHITESPACE")] == 2


def test_income_bounds_of_a_table_without_incomes(raw):
    cleaned = clean_investor_transactions(raw("investor_transactions", [tx_row(income=None)]))
    row = income_bounds(cleaned.table).first()
    assert row["lower_bound"] is None and row["flagged_rows"] == 0


def test_audit_over_the_stored_table_equals_the_planned_audit(spark, data_dir, tmp_path):
    from fundlake.plans.catalog import Landing

    land = Landing(spark, f"{data_dir}/odd")
    for name in ("nav_history", "investor_transactions", "fund_master"):
        cleaned = land.cleaned(name)
        cleaned.table.write.parquet(str(tmp_path / name))
        stored = spark.read.parquet(str(tmp_path / name))
        assert Counter(map(tuple, cleaned.audit_over(stored).collect())) == Counter(map(tuple, cleaned.audit.collect()))


def test_keep_first_picks_the_lowest_line_in_both_forms(spark):
    from fundlake.operators.cleaning import keep_first

    rows = [(1, None, D("5"), "x", 3), (1, None, None, "y", 1), (1, 2, D("7"), "z", 2), (None, None, D("9"), "w", 4),
            (None, None, D("8"), "v", 5)]
    df = spark.createDataFrame(rows, "a long, b long, v decimal(12,4), s string, line_no long")
    fixed = sorted(map(tuple, keep_first(df.drop("s"), ["a", "b"]).collect()), key=str)
    wide = sorted(map(tuple, keep_first(df, ["a", "b"]).collect()), key=str)
    assert fixed == sorted([(1, None, None, 1), (1, 2, D("7.0000"), 2), (None, None, D("9.0000"), 4)], key=str)
    assert [r[:3] + r[4:] for r in wide] == fixed
    plan = keep_first(df.drop("s"), ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
