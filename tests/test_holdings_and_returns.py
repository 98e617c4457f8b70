"""Positions, gains, return measures and the constrained load against answers worked out by hand or by plain Python."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import numpy as np
import pytest

from fundlake.operators import profiling
from fundlake.plans import returns, valuation, warehouse
from fundlake.schemas import clean_schema

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.fixture
def nav(spark):
    def make(*rows):
        return spark.createDataFrame([(code, day(n), D(value)) for code, n, value in rows], clean_schema("nav_history"))

    return make


@pytest.fixture
def tx(spark):
    def make(*rows):
        columns = "investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr decimal(14,2)"
        return spark.createDataFrame([(who, code, day(n), kind, D(amount)) for who, code, n, kind, amount in rows], columns)

    return make


def test_transactions_take_the_next_nav_within_a_week(nav, tx):
    prices = nav((1, 0, "10"), (1, 3, "20"), (1, 20, "40"), (1, 900, "1"), (2, 5, "3"))
    rows = tx(("a", 1, 0, "SIP", "5"), ("a", 1, 1, "SIP", "5"), ("a", 1, 4, "SIP", "5"), ("a", 1, 12, "SIP", "5"),
              ("a", 1, 13, "Redemption", "4"), ("a", 1, 0, "Switch", "9"), ("b", 2, 5, "Lumpsum", "1"), ("b", 3, 5, "Lumpsum", "1"))
    priced = valuation.price_transactions(rows, prices)
    got = {(r.amfi_code, (r.transaction_date - DAY).days): (r.price, r.units) for r in priced.collect()}
    assert got == {
        (1, 0): (D(10), D("0.5")), (1, 1): (D(20), D("0.25")), (1, 4): (None, None), (1, 12): (None, None),
        (1, 13): (D(40), D("0.1")), (2, 5): (D(3), D("0.3333")), (3, 5): (None, None),
    }
    positions = {r.investor_id: tuple(r)[2:] for r in valuation.investor_positions(priced, prices).collect()}
    assert positions == {"a": (D(10), D(4), D("0.65"), D(26), D(20)), "b": (D(1), D(0), D("0.3333"), D(1), D(0))}


def plain_gains(rows, price):
    """First in, first out, one unit lot at a time."""
    lots, gains, uncovered = {}, Counter(), Counter()
    for who, code, n, kind, amount in sorted(rows, key=lambda r: (r[2], r[3] == "Redemption")):
        held = lots.setdefault((who, code), [])
        units = (D(amount) / price[n]).quantize(D("0.0001"), ROUND_HALF_UP)
        if kind != "Redemption":
            held.append([n, units])
            continue
        while units and held:
            taken = min(units, held[0][1])
            gains[who, code, day(held[0][0]), day(n)] += taken
            held[0][1] -= taken
            units -= taken
            if not held[0][1]:
                held.pop(0)
        if units:
            uncovered[who, code, day(n)] += units
    return gains, uncovered


def test_gains_match_units_first_in_first_out(nav, tx):
    rng = np.random.default_rng(4)
    rows = [("ab"[rng.integers(2)], int(rng.integers(2)), int(rng.integers(25)), ["SIP", "Lumpsum", "Redemption"][rng.integers(3)], str(rng.integers(1, 90)))
            for _ in range(220)]
    price = {n: D(str(round(3 + n * 1.37 % 5, 4))) for n in range(25)}
    priced = valuation.price_transactions(tx(*rows), nav(*[(code, n, str(p)) for n, p in price.items() for code in (0, 1)]))
    matched, uncovered = valuation.matched_units(priced)
    gains, missing = plain_gains(rows, price)
    got = valuation.realised_gains(matched).collect()
    assert {tuple(r)[:4]: r.units for r in got} == dict(gains) and len(got) == len(gains)
    assert {tuple(r)[:3]: r.units for r in uncovered.collect()} == dict(missing) and missing
    for r in got:
        cost, proceeds = ((r.units * price[(d - DAY).days]).quantize(D("0.01"), ROUND_HALF_UP) for d in (r.bought_on, r.sold_on))
        assert tuple(r)[5:] == (cost, proceeds, proceeds - cost, (r.sold_on - r.bought_on).days)


def test_instalments_grown_at_the_rate_give_the_final_value(nav):
    rng = np.random.default_rng(8)
    series = [(code, n, str(round(float(v), 4))) for code, drift in ((1, 0.001), (2, -0.004), (3, 0.0))
              for n, v in enumerate(100 * np.exp(np.cumsum(rng.normal(drift, 0.01, 700)))) if n % 3]
    series += [(4, 0, "10"), (4, 364, "11"), (5, 0, "10"), (6, 0, "10"), (6, 366, "5")]
    got = {r.amfi_code: r for r in returns.sip_returns_by_scheme(nav(*series)).collect()}
    assert got.keys() == {1, 2, 3, 4, 6} and got[4].sip_return_pct is None and got[4].final_value_inr == pytest.approx(1100)
    assert got[6].sip_return_pct == pytest.approx(100 * (0.5 ** (365 / 366) - 1))
    for code in (1, 2, 3):
        prices = [(day(n), float(v)) for c, n, v in series if c == code]
        last = prices[-1]
        firsts = list({d.replace(day=1): (d, v) for d, v in reversed(prices)}.values())
        paid = [(d, v) for d, v in firsts if d < last[0]]
        assert got[code].instalments == len(paid)
        assert got[code].final_value_inr == pytest.approx(sum(1000 / v for _, v in paid) * last[1])
        rate = 1 + got[code].sip_return_pct / 100
        assert sum(1000 * rate ** ((last[0] - d).days / 365) for d, _ in paid) == pytest.approx(got[code].final_value_inr, rel=1e-10)


def test_gaps_skip_weekends_but_weekends_do_not_end_them(nav):
    # Day 0 is a Monday; scheme 1 has a NAV on a Saturday inside a gap from Thursday to Tuesday.
    rows = nav((1, 0, "1"), (1, 1, "1"), (1, 2, "1"), (1, 5, "1"), (1, 9, "1"), (1, 12, "1"), (2, 4, "1"), (3, 5, "1"), (3, 7, "1"), (3, 9, "1"))
    got = {r.amfi_code: tuple(r)[1:] for r in returns.nav_gap_report(rows).collect()}
    assert got == {
        1: (day(0), day(12), 6, 4, [day(n) for n in (3, 4, 7, 8, 10, 11)]),
        2: (day(4), day(4), 0, 0, []),
        3: (day(5), day(9), 1, 1, [day(8)]),
    }


def test_beta_of_a_scheme_that_doubles_its_index(spark, nav):
    index = [100, 110, 99, 108.9]
    fund = [10, 12, 9.6, 11.52]
    fm = spark.createDataFrame([(1, "I"), (2, "I"), (3, None)], "amfi_code long, benchmark string")
    closes = spark.createDataFrame([(day(2 * i), "I", D(str(v))) for i, v in enumerate(index)] + [(day(1), "I", D(0))], clean_schema("benchmark_indices"))
    rows = nav(*[(1, 2 * i, str(v)) for i, v in enumerate(fund)], (1, 1, "77"), *[(2, 2 * i, "5") for i in range(3)], (3, 0, "1"), (3, 2, "1"), (3, 4, "1"))
    got = {r.amfi_code: r for r in returns.fund_benchmark_beta(fm, rows, closes).collect()}
    assert got.keys() == {1, 2} and got[1].observations == 3 and got[2].observations == 2
    assert (got[1].beta, got[1].correlation) == pytest.approx((2, 1)) and got[1].alpha_ann_pct == pytest.approx(0, abs=1e-9)
    assert got[2].beta == 0 and got[2].correlation is None


def test_columns_are_profiled_with_nulls_and_blanks(spark):
    rows = [(3, "a", None), (1, " a", D(1)), (2, None, D(1)), (1, " a", D(1))]
    df = spark.createDataFrame(rows, "line_no long, `odd name` string, n decimal(5,2)")
    assert [tuple(r) for r in profiling.column_profile("t", df, n=3).orderBy("position").collect()] == [
        ("t", "line_no", 1, "bigint", 3, ["1", "1", "2"]),
        ("t", "odd name", 2, "string", 2, [" a", " a", None]),
        ("t", "n", 3, "decimal(5,2)", 1, ["1.00", "1.00", "1.00"]),
    ]
    assert profiling.column_profile("t", df.limit(0)).where("distinct_count = 0 and size(first_values) = 0").count() == 3


@pytest.fixture
def clean_tables(spark):
    funds = [(code, "H", "S", "Debt", "Liquid", plan, None, None, D(1), None, 1, 1, None, "Low", None)
             for code, plan in ((1, "Direct"), (2, "Growth"), (3, "Regular"))]
    performance = [(1, "s", "h", "c", "p", *[None] * 10, None, D(1), rating, grade) for rating, grade in ((5, "x"), (5, "x"), (4, "x"), (9, "x"), (3, "y" * 51))]
    navs = [(1, day(0), D(1)), (2, day(0), D(1)), (9, day(0), D(1)), (3, day(0), None)]
    return {
        name: spark.createDataFrame([tuple(r[: len(clean_schema(name))]) for r in rows], clean_schema(name))
        for name, rows in {"nav_history": navs, "fund_master": funds, "scheme_performance": performance}.items()
    }


def test_load_keeps_one_row_per_key_and_sets_the_others_aside(spark, clean_tables, tmp_path):
    root = str(tmp_path)
    columns = {"nav_history": {"DAY": "nav_date"}}
    tables = clean_tables | {"nav_history": clean_tables["nav_history"].selectExpr("amfi_code", "date_format(nav_date, 'dd-MM-yyyy') as DAY", "nav")}
    report = warehouse.load_warehouse(spark, tables, root, columns)
    assert [tuple(r) for r in report.collect()] == [("fund_master", 3, 2, 1), ("nav_history", 4, 1, 3), ("scheme_performance", 5, 1, 4)]
    assert sorted(r.amfi_code for r in warehouse.loaded_table(spark, root, "fund_master").collect()) == [1, 3]
    assert warehouse.loaded_table(spark, root, "nav_history").collect() == [(1, day(0), D("1.0000"))]
    assert [r.morningstar_rating for r in warehouse.loaded_table(spark, root, "scheme_performance").collect()] == [4]
    refused = warehouse.loaded_table(spark, root, "scheme_performance", rejected=True)
    assert sorted(r.failed_rules for r in refused.collect()) == [["morningstar_rating_range"], ["risk_grade_length"], ["unique_key"], ["unique_key"]]
    refused = warehouse.loaded_table(spark, root, "nav_history", rejected=True)
    assert sorted(r.failed_rules for r in refused.collect()) == [["fund_exists"], ["fund_exists"], ["not_null_nav"]]


def test_strict_load_leaves_the_current_one_in_place(spark, clean_tables, tmp_path):
    root = str(tmp_path)
    with pytest.raises(ValueError, match="fund_master"):
        warehouse.load_warehouse(spark, clean_tables, root, strict=True)
    assert not (tmp_path / "current").exists()
    good = {"fund_master": clean_tables["fund_master"].where("plan <> 'Growth'")}
    warehouse.load_warehouse(spark, good, root, strict=True)
    with pytest.raises(ValueError, match="scheme_performance"):
        warehouse.load_warehouse(spark, good | {"scheme_performance": clean_tables["scheme_performance"]}, root, strict=True)
    assert warehouse.loaded_table(spark, root, "fund_master").count() == 2
