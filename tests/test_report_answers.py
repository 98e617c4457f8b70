"""Register, performance, transaction and profiling reports against answers worked out by hand.

The rows hold NULLs, ties and values exactly at a limit.
"""

import datetime as dt
import math
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundlake.operators import profiling
from fundlake.plans import funds, investors, kpis, pipeline, portfolio, timeseries
from fundlake.plans.cleaners import clean_category_inflows
from fundlake.schemas import clean_schema, raw_schema


@pytest.fixture
def table(spark):
    """A clean table from tuples for the named columns; numbers may be texts, other columns are NULL."""

    def make(name, columns, *rows):
        schema, columns = clean_schema(name), columns.split()
        full = []
        for row in rows:
            given = dict(zip(columns, row, strict=True))
            full.append(tuple(
                D(given[f.name]) if f.dataType.typeName() == "decimal" and given.get(f.name) is not None else given.get(f.name)
                for f in schema.fields
            ))
        return spark.createDataFrame(full, schema)

    return make


def got(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


# --- scheme register ------------------------------------------------------------------------------


def test_schemes_and_funds_per_house_and_category(table):
    fm = table("fund_master", "amfi_code fund_house plan category", (1, "H1", "Direct", "Debt"), (2, "H1", "Regular", "Equity"),
               (3, "H1", None, "Equity"), (4, None, "Direct", None), (5, "H0", "Direct", "Debt"))
    assert got(funds.schemes_per_house(fm)) == [("H1", 3, 1, 1), ("H0", 1, 1, 0), (None, 1, 1, 0)]
    assert got(funds.funds_per_house(fm)) == [("H1", 3), ("H0", 1), (None, 1)]
    assert got(funds.funds_per_category(fm)) == [("Debt", 2), ("Equity", 2), (None, 1)]


def test_expense_reports_round_half_up_and_exclude_the_threshold(table):
    fm = table("fund_master", "amfi_code category plan expense_ratio_pct", (1, "Equity", "Direct", "1.50"),
               (2, "Equity", "Direct", "1.51"), (3, "Equity", "Direct", None), (4, "Debt", None, None), (5, "Gold", "Direct", "1.51"))
    assert got(funds.expense_by_category(fm)) == [
        ("Debt", None, None, None, None, 1),
        ("Equity", "Direct", D("1.51"), D("1.50"), D("1.51"), 3),  # the mean is 1.505
        ("Gold", "Direct", D("1.51"), D("1.51"), D("1.51"), 1),
    ]
    assert got(funds.expensive_funds(fm), "amfi_code") == [(2,), (5,)]


def test_name_search_counts_shared_trigrams(table):
    fm = table("fund_master", "amfi_code scheme_name", (1, "abd"), (2, "abc"), (3, "xyz"), (4, None))
    # "abc" and "abd" share two of six trigrams.
    assert got(funds.fund_name_search(fm, "abc", 0.3), "amfi_code", "similarity") == [(2, 1.0), (1, pytest.approx(1 / 3))]
    assert got(funds.fund_name_search(fm, "abc", 0.34), "amfi_code") == [(2,)]


# --- scheme performance ---------------------------------------------------------------------------


@pytest.fixture
def joined(table):
    """A register of codes 1 to 5 and performance of codes 1 to 4 and 9."""
    fm = table("fund_master", "amfi_code scheme_name fund_house category plan", (1, "One", "A", "LC", "Direct"),
               (2, "Two", "A", "LC", "Direct"), (3, "Three", "A", "LC", "Direct"), (4, "Four", "B", "LC", "Direct"), (5, "Five", "B", "LC", "Direct"))
    columns = "amfi_code scheme_name category return_1yr_pct return_3yr_pct return_5yr_pct benchmark_3yr_pct sharpe_ratio std_dev_ann_pct aum_crore morningstar_rating"
    sp = table("scheme_performance", columns,
               (1, "old name", "LC", "13", "12.00", "14", "10", "1.5", "17.99", "100", 5),
               (2, "Two", "LC", "11", "12.01", None, "12.01", "1.5", "18", "300", 5),
               (3, "Three", "LC", None, None, "9", "10", None, "10", "200", 4),
               (4, "Four", "MC", "9", "12.00", "11", None, "0", None, None, 5),
               (9, "Nine", None, "50", "60", "70", "10", "3", "40", "900", 5))
    return fm, sp


def test_ranked_lists_of_schemes(joined):
    fm, sp = joined
    assert got(funds.top_rated_funds(fm, sp), "amfi_code", "scheme_name") == [(2, "Two"), (1, "One"), (4, "Four")]
    assert got(funds.best_sharpe_funds(fm, sp), "amfi_code") == [(1,), (2,)]
    assert got(funds.top_five_year_returns(sp, 2), "amfi_code", "alpha_vs_benchmark") == [(2, D("0.00")), (9, D("50.00"))]
    assert got(funds.top_five_year_returns(sp, 2, nulls_first=False), "amfi_code") == [(9,), (1,)]
    assert got(funds.top_one_year_returns(sp, 2), "amfi_code") == [(3,), (9,)]
    assert got(funds.top_funds_by_aum(sp, 2), "amfi_code", "aum_crore") == [(9, D("900.00")), (2, D("300.00"))]


def test_strong_houses_compare_the_unrounded_mean(joined):
    # House A has mean 12.005 over two returns; house B has exactly 12 and is left out.
    assert got(funds.strong_fund_houses(*joined)) == [("A", 3, D("12.01"), D("1.50"), D("12.00"), D("12.01"))]


def test_aum_above_the_category_mean(joined):
    # LC holds 100, 300 and 200; the scheme at the mean and the one without a category are left out.
    assert got(funds.above_average_aum(joined[1]), "amfi_code", "category_avg_aum_crore") == [(2, D("200"))]


def test_benchmark_label_counts_strictly_better_periods(joined):
    labels = {r["amfi_code"]: (r["periods_beating_benchmark"], r["performance_label"]) for r in funds.benchmark_beaters(*joined).collect()}
    assert labels == {
        1: (3, "Consistent Outperformer ✅"), 2: (0, "Underperformer ❌"), 3: (0, "Underperformer ❌"), 4: (0, "Underperformer ❌"),
    }


def test_fact_sheet_takes_names_from_the_register(joined):
    rows = {r["amfi_code"]: r for r in funds.fund_fact_sheet(*joined).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1]["scheme_name"], rows[1]["alpha_3yr"], rows[3]["alpha_3yr"]) == ("One", D("2.00"), None)


def test_quadrants_with_limits_and_nulls(joined):
    assert got(funds.risk_return_quadrant(joined[1]), "amfi_code", "quadrant_label") == [
        (3, "Underperformer (Low Risk)"),
        (1, "Efficient (High Return, Low Risk)"),
        (2, "Inefficient (Low Return, High Risk)"),  # volatility of exactly 18 is not calm
        (9, "Outperformer (High Risk)"),
        (4, "Inefficient (Low Return, High Risk)"),
    ]


# --- transactions ---------------------------------------------------------------------------------


def test_transaction_reports_by_group(table):
    tx = table("investor_transactions", "investor_id transaction_type amount_inr state city_tier age_group gender payment_mode",
               ("a", "SIP", "10000000", "KA", "T30", "26-35", "Male", "Upi"), ("a", "SIP", "10050000", "KA", "T30", "26-35", "Male", "Upi"),
               ("b", "Lumpsum", "5", "MH", None, "26-35", None, "Upi"), ("b", "Redemption", "30000000", "MH", None, "26-35", None, None))
    assert got(investors.investor_demographics(tx)) == [("26-35", "Male", 1, 2), ("26-35", None, 1, 2)]
    # The redemption takes no part, neither in the flows nor in the shares.
    assert got(investors.city_tier_flows(tx), "city_tier", "transaction_count", "unique_investors", "total_inflow_crore", "pct_transactions") == [
        ("T30", 2, 1, D("2.01"), D("66.7")), (None, 1, 1, D("0.00"), D("33.3"))]
    assert got(investors.payment_mode_mix(tx)) == [
        ("Upi", "SIP", 2, D("10025000")), ("Upi", "Lumpsum", 1, D("5")), (None, "Redemption", 1, D("30000000"))]
    assert got(investors.state_distribution(tx, 1), "state", "total_transactions", "total_inflow_crore") == [("MH", 2, D("3.00"))]


# --- series ---------------------------------------------------------------------------------------


def test_sip_trend_texts(table):
    sip = table("monthly_sip_inflows", "month sip_inflow_crore yoy_growth_pct", (dt.date(2024, 2, 1), "2", "20.25"),
                (dt.date(2024, 1, 1), "1", None), (None, "3", "1"))
    assert got(timeseries.sip_trend(sip), "month", "yoy_growth_pct") == [("2024-01", "N/A (first year)"), ("2024-02", "20.3")]


def test_returns_and_risk_from_navs(table):
    nav = table("nav_history", "amfi_code nav_date nav", (1, dt.date(2020, 1, 1), "100"), (1, dt.date(2022, 1, 1), "121"),
                (1, dt.date(2023, 1, 1), "133.1"))
    row = timeseries.trailing_returns_from_nav(nav).first()
    assert row["as_of"] == dt.date(2023, 1, 1) and row["return_5yr_pct"] is None
    assert (row["return_1yr_pct"], row["return_3yr_pct"]) == (pytest.approx(10), pytest.approx(10))
    days = table("nav_history", "amfi_code nav_date nav", *[(1, dt.date(2024, 1, d), v) for d, v in ((1, "100"), (2, "110"), (3, "99"))])
    risk = timeseries.nav_risk_metrics(days).first()
    # Daily returns of +10 % and -10 %.
    assert (risk["observations"], risk["max_drawdown_pct"]) == (2, pytest.approx(-10))
    assert risk["std_dev_ann_pct"] == pytest.approx(10 * math.sqrt(2) * math.sqrt(252))


def test_yearly_return_against_the_benchmark(table):
    fm = table("fund_master", "amfi_code benchmark", (1, "NIFTY 50"), (2, None))
    nav = table("nav_history", "amfi_code nav_date nav", *[(c, d, v) for c in (1, 2) for d, v in ((dt.date(2024, 1, 2), "100"), (dt.date(2024, 12, 30), "110"))])
    index = table("benchmark_indices", "index_date index_name close_value", (dt.date(2024, 1, 1), "NIFTY 50", "0"),
                  (dt.date(2024, 1, 2), "NIFTY 50", "1000"), (dt.date(2024, 12, 31), "NIFTY 50", "1050"))
    assert got(timeseries.fund_vs_benchmark_annual(fm, nav, index)) == [
        (1, "NIFTY 50", 2024, pytest.approx(10), pytest.approx(5), pytest.approx(5))]


def test_series_of_the_first_landed_schemes(spark, table):
    landed = spark.createDataFrame([(7, 3), (8, 1), (7, 2), (9, 4)], "amfi_code bigint, line_no bigint")
    fm = table("fund_master", "amfi_code scheme_name", (7, "x" * 40), (8, "Eight"), (9, "Nine"))
    nav = table("nav_history", "amfi_code nav_date nav", *[(c, dt.date(2024, 1, 1), "1") for c in (9, 8, 7)])
    assert got(timeseries.first_fund_nav_series(landed, fm, nav, 2), "amfi_code", "label") == [(7, "x" * 30), (8, "Eight")]


def test_sector_weights_add_up_over_dates(table):
    fm = table("fund_master", "amfi_code scheme_name fund_house", (1, "One", "A"))
    ph = table("portfolio_holdings", "amfi_code stock_symbol sector weight_pct portfolio_date", (1, "TCS", "IT", "5", dt.date(2024, 1, 31)),
               (1, "TCS", "IT", "6.5", dt.date(2024, 2, 29)), (1, None, "IT", None, None), (1, "X", None, "20", None), (2, "TCS", "IT", "9", None))
    assert got(portfolio.sector_concentration(ph, fm)) == [("One", "A", None, D("20.00"), 1), ("One", "A", "IT", D("11.50"), 2)]


# --- profiling and verification -------------------------------------------------------------------


def test_value_profiles(spark):
    df = spark.createDataFrame([("x", None), ("x", None), (None, None), ("y", 1)], "a string, b int")
    assert got(profiling.missing_values("t", df)) == [("t", "a", 1, D("25.00")), ("t", "b", 3, D("75.00"))]
    assert got(profiling.distinct_value_report(df, ["a"])) == [("a", "x", 2), ("a", "y", 2), ("a", None, 2)]
    assert sorted(got(profiling.value_counts("t", df, ["a"]))) == [("t", "a", "x", 2), ("t", "a", "y", 1)]
    assert got(kpis.table_row_counts({"b": df, "a": df, "none": df.where("false")})) == [("a", 4), ("b", 4), ("none", 0)]


def test_percentiles_of_counts_equal_the_built_in_ones(spark):
    for values in ([], [3.25], [1.5, 1.5, 1.5, 9.0], [x * x % 97 / 4 for x in range(203)] + [7.0] * 150, [-2.5, -2.25, 0.5]):
        df = spark.createDataFrame([(v,) for v in values], "value double")
        points = [0.0, 0.01, 0.37, 0.5, 0.99, 1.0]
        want = df.agg(F.percentile("value", points)).first()[0] or [None] * len(points)
        have = profiling.percentiles_of_counts(df.groupBy("value").agg(F.count("*").alias("n")), points).first()[0]
        assert have == [pytest.approx(w) if w is not None else None for w in want]


# --- cleaning and the reporting model -------------------------------------------------------------


def test_category_inflows_keep_negative_flows(raw):
    rows = [("2024-01", " Large Cap\t", D("-5")), ("2024-13", None, None)]
    assert got(clean_category_inflows(raw("category_inflows", rows)).table) == [(dt.date(2024, 1, 1), "Large Cap", D("-5.00")), (None, None, None)]


def test_light_cleaning_drops_repeated_rows_only(spark):
    folder = tempfile.mkdtemp(prefix="fundlake-light-")
    rows = [("02-01-2024", "NIFTY", D("1"), 1), ("2024-01-02", "NIFTY", D("1"), 2), ("2024-01-02", "NIFTY ", D("1"), 3), ("soon", "NIFTY", D("1"), 4)]
    spark.createDataFrame(rows, raw_schema("benchmark_indices")).write.parquet(f"{folder}/in/benchmark_indices.parquet")
    assert got(pipeline.basic_clean(spark, f"{folder}/in", f"{folder}/out")) == [("benchmark_indices", 4, 3)]
    stored = spark.read.parquet(f"{folder}/out/cleaned_benchmark_indices").orderBy("line_no")
    assert got(stored, "date", "index_name", "line_no") == [
        (dt.date(2024, 1, 2), "NIFTY", 1), (dt.date(2024, 1, 2), "NIFTY ", 3), (None, "NIFTY", 4)]


def test_star_schema_covers_every_day_between_the_facts(table):
    fm = table("fund_master", "amfi_code", (1,))
    nav = table("nav_history", "amfi_code nav_date nav", (1, dt.date(2024, 2, 28), "1"))
    tx = table("investor_transactions", "investor_id transaction_date", ("a", dt.date(2024, 3, 2)))
    ph = table("portfolio_holdings", "amfi_code portfolio_date", (1, None))
    model = pipeline.star_schema(fm, table("scheme_performance", "amfi_code", (1,)), nav, tx, ph)
    assert got(model["dim_date"].orderBy("date"), "date_key", "is_weekend", "month_end") == [
        (20240228, False, dt.date(2024, 2, 29)), (20240229, False, dt.date(2024, 2, 29)),
        (20240301, False, dt.date(2024, 3, 31)), (20240302, True, dt.date(2024, 3, 31))]
    assert got(model["fact_nav"]) == [(1, 20240228, D("1.0000"))]
    assert got(model["fact_holdings"], "date_key") == [(None,)]
