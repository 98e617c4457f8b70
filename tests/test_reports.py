"""Reports on small clean tables built in the test, with hand-computed answers."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fundlake.plans import funds, investors, kpis, portfolio, timeseries
from fundlake.schemas import clean_schema


def clean(spark, name, rows):
    return spark.createDataFrame(rows, clean_schema(name))


def fm_rows(specs):
    """specs: (code, house, sub_category, plan, expense)."""
    return [
        (code, house, f"Scheme {code}", "Equity", sub, plan, dt.date(2020, 1, 1), "NIFTY 50",
         D(exp) if exp is not None else None, D("1.00"), 500, 1000, "M", "High", "EQ")
        for code, house, sub, plan, exp in specs
    ]


def sp_rows(specs):
    """specs: (code, category, r1, r3, r5, bench3, sharpe, aum, rating, vol)."""
    out = []
    for code, cat, r1, r3, r5, b3, sharpe, aum, rating, vol in specs:
        def dec(v):
            return D(v) if v is not None else None

        out.append((code, f"Scheme {code}", "House", cat, "Direct", dec(r1), dec(r3), dec(r5), dec(b3), D("1.00"),
                    D("1.0000"), dec(sharpe), D("1.0000"), dec(vol), D("-10.00"), dec(aum), D("1.00"), rating, "Low"))
    return out


def test_peer_rank_topper_ties_and_quartiles(spark):
    fm = clean(spark, "fund_master", fm_rows([(1, "H", "LC", "Direct", "1"), (2, "H", "LC", "Direct", "1"),
                                               (3, "H", "MC", "Direct", "1"), (4, "H", "MC", "Direct", "1"),
                                               (5, "H", "MC", "Direct", "1")]))
    sp = clean(spark, "scheme_performance", sp_rows([
        (1, "LC", None, "12", None, None, None, None, 5, None), (2, "LC", None, "10", None, None, None, None, 5, None),
        (3, "MC", None, "9", None, None, None, None, 5, None), (4, "MC", None, "9", None, None, None, None, 5, None),
        (5, "MC", None, None, None, None, None, None, 5, None)]))
    got = {r["amfi_code"]: (r["rank_3yr_in_category"], r["peers_count"], r["quartile_label"])
           for r in funds.peer_quartile_rank(fm, sp).collect()}
    assert got[1] == (1, 2, "🥇 Category Topper")
    assert got[2] == (2, 2, "🟠 Third Quartile")
    # A NULL return ranks first; the tie shares rank 2 (<= ceil(0.5 * 3)).
    assert got[5] == (1, 3, "🥇 Category Topper")
    assert got[3] == got[4] == (2, 3, "🟡 Second Quartile")


def test_two_peers_and_a_tie_at_the_top(spark):
    fm = clean(spark, "fund_master", fm_rows([(1, "H", "LC", "Direct", "1"), (2, "H", "LC", "Direct", "1")]))
    sp = clean(spark, "scheme_performance", sp_rows([(1, "LC", None, "12", None, None, None, None, 5, None),
                                                     (2, "LC", None, "12", None, None, None, None, 5, None)]))
    labels = [r["quartile_label"] for r in funds.peer_quartile_rank(fm, sp).collect()]
    assert labels == ["🥇 Category Topper", "🥇 Category Topper"]


def test_moving_averages_count_rows_not_calendar_months(spark):
    fm = clean(spark, "fund_master", fm_rows([(1, "H", "LC", "Direct", "1")]))
    navs = [(1, dt.date(2024, 1, 10), D("10")), (1, dt.date(2024, 2, 10), D("20")), (1, dt.date(2024, 4, 10), D("30")),
            (1, dt.date(2024, 5, 10), D("40")), (1, dt.date(2024, 5, 11), D("40.0001"))]
    rows = timeseries.nav_moving_averages(clean(spark, "nav_history", navs), fm).collect()
    # The May mean 40.00005 rounds half up.
    assert [r["avg_monthly_nav"] for r in rows] == [D("10.0000"), D("20.0000"), D("30.0000"), D("40.0001")]
    assert [r["nav_3m_moving_avg"] for r in rows] == [D("10.0000"), D("15.0000"), D("20.0000"), D("30.0000")]
    assert rows[-1]["nav_12m_moving_avg"] == D("25.0000")


def test_annual_return_single_nav_is_zero(spark):
    fm = clean(spark, "fund_master", fm_rows([(1, "H", "LC", "Direct", "1")]))
    navs = [(1, dt.date(2023, 6, 1), D("10")), (1, dt.date(2024, 1, 2), D("10")), (1, dt.date(2024, 12, 31), D("12.345"))]
    rows = {r["nav_year"]: r for r in timeseries.annual_nav_returns(clean(spark, "nav_history", navs), fm).collect()}
    assert rows[2023]["annual_return_pct"] == D("0.00")
    assert rows[2024]["year_start_nav"] == D("10.00") and rows[2024]["year_end_nav"] == D("12.35")
    assert rows[2024]["annual_return_pct"] == D("23.45")


def tx(spark, rows):
    """rows: (investor, date, code, type, amount, income)."""
    full = [(inv, d, code, t, D(a), "S", "C", "T30", "26-35", "Male", D(i) if i is not None else None, "Upi",
             "Verified", dt.datetime(2024, 1, 1)) for inv, d, code, t, a, i in rows]
    return clean(spark, "investor_transactions", full)


def test_income_segments_bounds_and_null(spark):
    d = dt.date(2024, 1, 1)
    t = tx(spark, [("a", d, 1, "SIP", "100", "5"), ("b", d, 1, "Lumpsum", "300", "15"), ("c", d, 1, "SIP", "10", "30"),
                   ("d", d, 1, "Redemption", "20", None), ("e", d, 1, "SIP", "1", "4.99")])
    got = {r["income_segment"]: r for r in investors.investor_segments(t).collect()}
    assert set(got) == {"Low (<5L)", "Middle (5-15L)", "Upper-Middle (15-30L)", "High (30L+)"}
    high = got["High (30L+)"]
    assert high["unique_investors"] == 2 and high["avg_ticket_size"] == D("15")
    assert high["sip_pct"] == D("50.0") and high["lumpsum_pct"] == D("0.0")


def test_volume_shares_and_half_up_ticket(spark):
    d = dt.date(2024, 1, 1)
    t = tx(spark, [("a", d, 1, "SIP", "1.00", None), ("a", d, 1, "SIP", "2.00", None), ("b", d, 1, "Switch", "2.50", None)])
    got = {r["transaction_type"]: r for r in investors.volume_by_type(t).collect()}
    assert got["SIP"]["avg_ticket_size_inr"] == D("2")  # 1.5 rounds away from zero
    assert got["Switch"]["avg_ticket_size_inr"] == D("3")
    assert got["SIP"]["pct_of_total"] == D("66.7") and got["Switch"]["pct_of_total"] == D("33.3")


def test_monthly_flows_and_positions(spark):
    t = tx(spark, [("a", dt.date(2024, 1, 5), 1, "SIP", "100", None), ("a", dt.date(2024, 1, 9), 1, "Redemption", "30", None),
                   ("a", dt.date(2024, 3, 1), 1, "Lumpsum", "150", None), ("b", dt.date(2024, 3, 2), 2, "Switch", "9", None)])
    months = investors.monthly_net_flows(t).collect()
    assert [(r["month"], r["invested_inr"], r["redeemed_inr"], r["net_inr"], r["transactions"]) for r in months] == [
        (dt.date(2024, 1, 1), D("100.00"), D("30.00"), D("70.00"), 2),
        (dt.date(2024, 3, 1), D("150.00"), D("0.00"), D("150.00"), 2),
    ]
    assert months[0]["invested_growth_pct"] is None and months[1]["invested_growth_pct"] == D("50.00")
    pos = {(r["investor_id"], r["amfi_code"]): r for r in investors.investor_net_positions(t).collect()}
    assert pos[("a", 1)]["net_inr"] == D("220.00") and pos[("a", 1)]["last_date"] == dt.date(2024, 3, 1)
    assert pos[("b", 2)]["invested_inr"] == D("0.00") and pos[("b", 2)]["transactions"] == 1


def test_market_share_with_zero_total_and_previous_snapshot(spark):
    rows = [(dt.date(2024, 1, 31), "A", None, D("0.00"), 1), (dt.date(2024, 1, 31), "B", None, D("0.00"), 1),
            (dt.date(2024, 6, 30), "A", None, D("300.00"), 1), (dt.date(2024, 6, 30), "B", None, D("100.00"), 1)]
    got = timeseries.fund_house_market_share(clean(spark, "aum_by_fund_house", rows)).collect()
    assert [r["market_share_pct"] for r in got] == [None, None, D("75.00"), D("25.00")]
    assert [r["market_rank"] for r in got] == [1, 1, 1, 2]
    assert [r["qoq_aum_change_crore"] for r in got] == [None, None, D("300.00"), D("100.00")]


def test_sip_yoy_recomputes_published_growth(spark):
    rows = [(dt.date(2023, 1, 1), D("11517"), None, None, None, None),
            (dt.date(2024, 1, 1), D("13856"), None, None, None, D("20.31")),
            (dt.date(2024, 2, 1), D("1"), None, None, None, None)]
    got = timeseries.sip_yoy_growth(clean(spark, "monthly_sip_inflows", rows)).collect()
    assert got[1]["yoy_growth_pct"] == D("20.31") and got[1]["published_yoy_pct"] == D("20.31")
    assert got[0]["yoy_growth_pct"] is None and got[2]["prior_year_inflow_crore"] is None


def test_expense_histogram_edges(spark):
    fm = clean(spark, "fund_master", fm_rows([(i, "H", "LC", "Direct", e) for i, e in
                                               enumerate(["0.00", "0.25", "2.50", "2.51", "-0.01", None, "0.24"])]))
    got = {r["bucket"]: (r["lower"], r["upper"], r["funds"]) for r in funds.expense_histogram(fm).collect()}
    assert got[0] == (None, D("0.00"), 1) and got[11] == (D("2.50"), None, 1)
    assert got[1] == (D("0.00"), D("0.25"), 2) and got[2] == (D("0.25"), D("0.50"), 1)
    assert got[10] == (D("2.25"), D("2.50"), 1) and got[5][2] == 0
    assert len(got) == 12


def test_kpi_snapshot_latest_values(spark):
    fm = clean(spark, "fund_master", fm_rows([(1, "H1", "LC", "Direct", "1"), (2, "H2", "LC", "Direct", "1"),
                                               (3, None, "LC", "Direct", "1")]))
    aum = clean(spark, "aum_by_fund_house", [(dt.date(2024, 1, 31), "A", None, D("5"), 1),
                                             (dt.date(2024, 6, 30), "A", None, D("7"), 1),
                                             (dt.date(2024, 6, 30), "B", None, D("3"), 1),
                                             (None, "C", None, D("100"), 1)])
    sip = clean(spark, "monthly_sip_inflows", [(dt.date(2024, 5, 1), D("9"), None, None, None, None),
                                               (dt.date(2024, 6, 1), D("8"), None, None, None, None)])
    t = tx(spark, [("a", dt.date(2024, 1, 1), 1, "SIP", "1", None), ("a", dt.date(2024, 1, 1), 1, "SIP", "1", None)])
    row = kpis.kpi_snapshot(fm, aum, sip, t).first()
    assert tuple(row) == (2, 3, D("10.00"), D("8.00"), 1, 2)


def test_box_stats_whiskers_and_outliers(spark):
    from fundlake.operators.profiling import box_stats, describe_by

    values = ["1", "2", "3", "4", "100"]
    sp = clean(spark, "scheme_performance",
               sp_rows([(i, "LC", None, v, None, None, None, None, 5, None) for i, v in enumerate(values)]))
    box = box_stats(sp, "category", "return_3yr_pct").first()
    assert (box["q1"], box["median"], box["q3"]) == (2.0, 3.0, 4.0)
    assert (box["whisker_low"], box["whisker_high"], box["outliers"]) == (1.0, 4.0, 1)
    desc = describe_by(sp, "category", "return_3yr_pct").first()
    assert desc["count"] == 5 and desc["p50"] == 3.0 and desc["max"] == 100.0


def test_stock_overlap_threshold(spark):
    d = dt.date(2024, 3, 31)
    rows = [(c, "TCS", "TCS", "IT", D("5"), D("1.01"), None, d) for c in (1, 2, 3)]
    rows += [(1, "INFY", "Infosys", "IT", D("5"), D("1"), None, d), (2, "INFY", "Infosys", "IT", None, D("1"), None, d)]
    got = portfolio.stock_overlap(clean(spark, "portfolio_holdings", rows)).collect()
    assert [(r["stock_symbol"], r["fund_count"], r["avg_weight_pct"]) for r in got] == [("TCS", 3, D("5.00"))]
    assert got[0]["total_market_value_cr"] == D("3.03")


def test_inflow_change_keeps_unparsed_months_last(spark):
    rows = [(None, "Large Cap", D("5")), (dt.date(2024, 1, 1), "Large Cap", D("10")),
            (dt.date(2024, 3, 1), "Large Cap", D("7.5"))]
    got = timeseries.category_inflow_change(clean(spark, "category_inflows", rows)).collect()
    assert [(r["month"], r["mom_change_crore"]) for r in got] == [
        (dt.date(2024, 1, 1), None), (dt.date(2024, 3, 1), D("-2.50")), (None, D("-2.50"))]


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    from collections import Counter

    from fundlake.plans.catalog import Landing

    tx = Landing(spark, f"{data_dir}/odd").clean("investor_transactions")
    for report in (investors.volume_by_type, investors.investor_segments, investors.investor_net_positions):
        one = Counter(map(tuple, report(tx.coalesce(1)).collect()))
        many = Counter(map(tuple, report(tx.repartition(7, "investor_id")).collect()))
        assert one == many


def test_category_summary_half_even_and_unrounded(spark):
    rows = fm_rows([(1, "H", "LC", "Direct", "1.00"), (2, "H", "LC", "Direct", "1.01"), (3, "H", "LC", "Direct", None)])
    base = clean(spark, "fund_master", rows)
    # Minimum amounts 500 and 501 average 500.5: half to even gives 500.
    fm = base.withColumn("min_sip_amount", F.when(F.col("amfi_code") == 2, 501).otherwise(F.col("min_sip_amount")))
    row = funds.category_summary(fm).first()
    assert (row["fund_count"], row["avg_expense_ratio"]) == (3, D("1.00"))
    assert row["avg_min_sip"] == 500
    plain = funds.category_summary(fm, rounded=False).first()
    assert plain.asDict().keys() == {"category", "fund_count", "avg_expense_ratio", "avg_min_sip"}
    assert abs(plain["avg_expense_ratio"] - 1.005) < 1e-12
