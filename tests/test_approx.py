"""Approximate aggregates stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from fundlake.plans.catalog import Landing
from fundlake.plans.investors import approx_distinct_investors_by_fund, approx_income_percentiles


def test_distinct_investor_estimates_within_five_percent(spark, data_dir):
    tx = Landing(spark, f"{data_dir}/sf0.01").clean("investor_transactions")
    exact = {r[0]: (r[1], r[2]) for r in tx.groupBy("amfi_code").agg(F.count_distinct("investor_id"), F.count(F.lit(1))).collect()}
    approx = {r["amfi_code"]: (r["approx_investors"], r["transactions"]) for r in approx_distinct_investors_by_fund(tx).collect()}
    assert set(approx) == set(exact)
    for code, (n, rows) in exact.items():
        est, got_rows = approx[code]
        assert got_rows == rows
        assert abs(est - n) <= 0.05 * n, code


def test_income_percentiles_within_one_percent(spark, data_dir):
    tx = Landing(spark, f"{data_dir}/sf0.01").clean("investor_transactions")
    ps = [0.01, 0.25, 0.5, 0.75, 0.99]
    exact = tx.agg(F.percentile(F.col("annual_income_lakh").cast("double"), ps)).first()[0]
    got = {r["p"]: r["income_value"] for r in approx_income_percentiles(tx).collect()}
    assert sorted(got) == ps
    for p, want in zip(ps, exact):
        assert abs(got[p] - want) <= 0.01 * abs(want), p
