"""Batch pipeline: loading policies, code changes, quarantine, feed landing and append-only merge."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest

from fundlake.plans import pipeline
from fundlake.plans.catalog import Landing
from fundlake.schemas import DATASETS, clean_schema


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Landing(spark, f"{data_dir}/odd")


def test_load_replace_append_and_fail(spark, odd):
    target = tempfile.mkdtemp(prefix="fundlake-test-")
    tables = {"fund_master": odd.clean("fund_master"), "scheme_performance": odd.clean("scheme_performance")}
    first = {r[0]: r[1] for r in pipeline.load_tables(spark, tables, target).collect()}
    again = {r[0]: r[1] for r in pipeline.load_tables(spark, tables, target).collect()}
    assert first == again == {n: t.count() for n, t in tables.items()}
    appended = {r[0]: r[1] for r in pipeline.load_tables(spark, tables, target, policy="append").collect()}
    assert appended == {n: 2 * c for n, c in first.items()}
    ids = spark.read.parquet(f"{target}/fund_master").select("surrogate_id").collect()
    assert len({r[0] for r in ids}) == len(ids)
    with pytest.raises(Exception):
        pipeline.load_tables(spark, tables, target, policy="fail")


def test_all_null_rows_are_not_loaded(spark):
    target = tempfile.mkdtemp(prefix="fundlake-test-")
    rows = [(None,) * 6, (dt.date(2024, 1, 1), None, None, None, None, None)]
    inflows = spark.createDataFrame(rows, clean_schema("monthly_sip_inflows"))
    counts = pipeline.load_tables(spark, {"monthly_sip_inflows": inflows}, target).collect()
    assert counts[0]["row_count"] == 1


def test_code_changes_cascade_and_block_deletes(spark, odd):
    fm = odd.clean("fund_master")
    codes = sorted(r[0] for r in fm.select("amfi_code").collect())
    children = {c: odd.clean(c) for c in ("nav_history", "scheme_performance", "investor_transactions", "portfolio_holdings")}
    held = {r[0] for r in children["nav_history"].select("amfi_code").distinct().collect()}
    unheld = [c for c in codes if c not in held and all(
        children[n].where(children[n].amfi_code == c).limit(1).count() == 0 for n in children)]
    renamed, blocked = codes[0], sorted(held & set(codes))[1]
    requests = [(renamed, 999001), (blocked, None), (123, 456), (codes[2], codes[3])]
    if unheld:
        requests.append((unheld[0], None))
    changes = spark.createDataFrame([(o, n, dt.datetime(2026, 1, 1)) for o, n in requests] * 2,
                                    "old_amfi_code long, new_amfi_code long, changed_at timestamp")
    outcomes = {(r[0], r[1]): r[2] for r in pipeline.code_change_outcomes(changes, fm, children).collect()}
    assert outcomes[(renamed, 999001)] == "updated"
    assert outcomes[(blocked, None)] == "blocked_delete"
    assert outcomes[(123, 456)] == "unknown_code"
    assert outcomes[(codes[2], codes[3])] == "key_conflict"
    if unheld:
        assert outcomes[(unheld[0], None)] == "deleted"
    out = tempfile.mkdtemp(prefix="fundlake-test-")
    paths = pipeline.apply_code_changes(pipeline.code_change_outcomes(changes, fm, children), fm, children, out)
    new_fm = {r[0] for r in spark.read.parquet(paths["fund_master"]).select("amfi_code").collect()}
    assert 999001 in new_fm and renamed not in new_fm and blocked in new_fm
    if unheld:
        assert unheld[0] not in new_fm
    nav_before = children["nav_history"].where(children["nav_history"].amfi_code == renamed).count()
    nav_after = spark.read.parquet(paths["nav_history"]).where("amfi_code = 999001").count()
    assert nav_before == nav_after


def test_strict_quarantine_aborts_and_lenient_splits(spark, odd):
    tx, fm = odd.clean("investor_transactions"), odd.clean("fund_master")
    target = tempfile.mkdtemp(prefix="fundlake-test-")
    with pytest.raises(ValueError):
        pipeline.load_with_quarantine(tx, fm, target, strict=True)
    assert not os.path.exists(f"{target}/investor_transactions")
    quarantined = pipeline.load_with_quarantine(tx, fm, target)
    passed = spark.read.parquet(f"{target}/investor_transactions")
    assert quarantined.count() + passed.count() == tx.count()
    assert quarantined.where("size(failed_rules) = 0").count() == 0


def test_append_new_navs_is_idempotent(spark):
    stored = tempfile.mkdtemp(prefix="fundlake-test-") + "/nav"
    spark.createDataFrame([(1, dt.date(2024, 1, 2), D("10"))], clean_schema("nav_history")).write.parquet(stored)
    rows = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), D("11"), dt.datetime(2024, 1, 5)), (1, dt.date(2024, 1, 3), D("12"), dt.datetime(2024, 1, 5)),
         (1, dt.date(2024, 1, 3), D("13"), dt.datetime(2024, 1, 4)), (1, None, D("1"), dt.datetime(2024, 1, 4))],
        "amfi_code long, nav_date date, nav decimal(12,4), fetched_at timestamp")
    first = pipeline.append_new_navs(spark, rows, stored).first()
    assert (first["rows_inserted"], first["rows_skipped"]) == (1, 1)
    again = pipeline.append_new_navs(spark, rows, stored).first()
    assert (again["rows_inserted"], again["rows_skipped"]) == (0, 2)
    got = sorted((r[1], r[2]) for r in spark.read.parquet(stored).collect())
    assert got == [(dt.date(2024, 1, 2), D("10.0000")), (dt.date(2024, 1, 3), D("13.0000"))]


def test_feed_landing_writes_one_folder_per_scheme(spark, odd):
    out = tempfile.mkdtemp(prefix="fundlake-test-")
    # A made-up, cut-off document added for the test.
    broken = spark.createDataFrame([(7, '{"data":[{"date":"01-01-2024","na', dt.datetime(2024, 1, 1))],
                                   odd.raw("nav_feed").schema)
    stored = pipeline.land_nav_feed(spark, odd.raw("nav_feed").unionByName(broken), out)
    codes = {r[0] for r in stored.select("amfi_code").distinct().collect()}
    folders = {int(name.split("=")[1]) for name in os.listdir(f"{out}/nav_feed_rows") if name.startswith("amfi_code=")}
    assert folders == codes
    rejects = spark.read.parquet(f"{out}/nav_feed_rejects").where("amfi_code = 7").collect()
    assert [r["reason"] for r in rejects] == ["broken_json"]


def test_cleaning_run_writes_tables_and_audit(spark, data_dir):
    out = tempfile.mkdtemp(prefix="fundlake-test-")
    summary = {r["dataset"]: r for r in pipeline.run_cleaning(spark, f"{data_dir}/odd", out).collect()}
    assert set(summary) == set(DATASETS)
    for name in DATASETS:
        assert os.path.isdir(f"{out}/cleaned_{name}")
        r = summary[name]
        assert r["rows_in"] - r["rows_out"] == r["rows_dropped"]
    audit = spark.read.json(f"{out}/audit_log")
    assert audit.where("action = 'SUMMARY'").count() == len(DATASETS)
    assert audit.where("action LIKE 'REFERENTIAL_INTEGRITY_%'").count() == 4


def test_defaults_fill_absent_columns_not_nulls(spark, odd):
    target = tempfile.mkdtemp(prefix="fundlake-test-")
    fm = odd.clean("fund_master")
    tables = {"fund_master": fm.drop("exit_load_pct"), "scheme_performance": odd.clean("scheme_performance")}
    pipeline.load_tables(spark, tables, target)
    loaded = spark.read.parquet(f"{target}/fund_master")
    assert {r[0] for r in loaded.select("exit_load_pct").distinct().collect()} == {D("0.00")}
    pipeline.load_tables(spark, {"fund_master": fm}, target)
    nulls_in = fm.where("exit_load_pct IS NULL").count()
    assert spark.read.parquet(f"{target}/fund_master").where("exit_load_pct IS NULL").count() == nulls_in
    perf = spark.read.parquet(f"{target}/scheme_performance")
    assert perf.where("as_of_date IS NULL").count() == 0 and "loaded_at" in perf.columns


def test_reports_over_a_cleaned_folder_equal_reports_over_the_landing(spark, data_dir):
    from fundlake.plans import investors, timeseries

    out = tempfile.mkdtemp(prefix="fundlake-test-")
    pipeline.run_cleaning(spark, f"{data_dir}/odd", out).collect()
    fresh = Landing(spark, f"{data_dir}/odd")
    stored = Landing(spark, f"{data_dir}/odd", cleaned=out)
    for report in (lambda l: investors.volume_by_type(l.clean("investor_transactions")),
                   lambda l: timeseries.nav_moving_averages(l.clean("nav_history"), l.clean("fund_master"))):
        assert Counter(map(tuple, report(stored).collect())) == Counter(map(tuple, report(fresh).collect()))
    assert "cleaned_nav_history" in stored.clean("nav_history").inputFiles()[0]
