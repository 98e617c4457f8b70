"""What jobs write beside their result, and loading under contracts and own column names."""

import tempfile
from decimal import Decimal as D

import pytest

from fundlake.plans import jobs, pipeline
from fundlake.plans.targets import TARGETS
from fundlake.schemas import DATASETS, clean_schema


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="fundlake-out-") + "/run"


@pytest.mark.parametrize("name", DATASETS)
def test_cleaning_writes_table_and_audit(spark, data_dir, out, name):
    table = jobs.JOBS[f"clean_{name}"](spark, f"{data_dir}/odd", out)
    assert table.count() == spark.read.parquet(f"{out}/cleaned_{name}").count()
    audit = spark.read.json(f"{out}/audit_log")
    assert {r["dataset"] for r in audit.collect()} == {name}
    rows_in = spark.read.parquet(f"{data_dir}/odd/{name}.parquet").count()
    assert audit.where("action = 'SUMMARY'").first()["details"] == f"{table.count()} of {rows_in} rows are in the clean table"


def test_reports_written_beside_results(spark, data_dir, out):
    root = f"{data_dir}/odd"
    jobs.profile_tables(spark, root, f"{out}/profile")
    types = spark.read.parquet(f"{out}/profile/column_types")
    assert types.where("table_name = 'nav_history' and column_name = 'nav'").first()["data_type"] == "decimal(12,4)"
    heads = spark.read.parquet(f"{out}/profile/first_rows").groupBy("table_name").count().collect()
    assert len(heads) == len(DATASETS) and all(r["count"] <= 5 for r in heads)

    jobs.fund_nav_coverage(spark, root, f"{out}/coverage")
    counts = spark.read.parquet(f"{out}/coverage/code_counts").first()
    codes = [jobs.JOBS[f"clean_{n}"](spark, root).select("amfi_code").dropna().distinct().count() for n in ("fund_master", "nav_history")]
    assert list(counts) == codes

    merged = jobs.nav_feed_merge(spark, root, f"{out}/merge").count()
    inserted, _ = spark.read.parquet(f"{out}/merge/merge_counts").first()
    assert merged == inserted + jobs.clean_nav_history(spark, root).count()


def test_checked_load_sets_violations_aside(spark, out):
    assert set(TARGETS) == set(DATASETS)
    schema = clean_schema("nav_history")
    fm = spark.createDataFrame([(1, "H", "S", "C", "SC", "Direct", None, None, D("1"), None, 500, 500, None, "Low", None),
                                (2, "H", "S", "C", "SC", "Direkt", None, None, D("3"), None, 0, 500, None, "Low", None)], clean_schema("fund_master"))
    nav = spark.createDataFrame([(1, None, D("1")), (2, None, D("0"))], schema)
    good = spark.sql("select 1L amfi_code, date'2024-01-01' nav_date, 5 nav union all select 1L, date'2024-01-02', 5 union all select 1L, date'2024-01-02', 6")
    counts = pipeline.load_tables(spark, {"nav_history": nav.union(good), "fund_master": fm}, out, checked=True)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"fund_master": 1, "nav_history": 1}
    refused = spark.read.parquet(f"{out}/fund_master_quarantine").first()
    assert refused["failed_rules"] == ["expense_ratio_pct_range", "min_sip_amount_positive", "plan_enum"]
    broken = sorted(r["failed_rules"] for r in spark.read.parquet(f"{out}/nav_history_quarantine").collect())
    # Scheme 2 was refused itself, so its NAV has no scheme to belong to.
    assert broken == [["fund_exists", "nav_positive", "not_null_nav_date"], ["not_null_nav_date"], ["unique_key"], ["unique_key"]]


def test_file_with_its_own_column_names(spark, out):
    rows = spark.createDataFrame([("7", "02-01-2024", "1.23456"), ("x", "2024-02", "no")], "code string, day string, nav string")
    mapped = pipeline.with_target_columns(rows, "nav_history", {"code": "amfi_code", "day": "nav_date"})
    assert mapped.schema.simpleString() == "struct<amfi_code:bigint,nav_date:date,nav:decimal(12,4)>"
    assert [tuple(map(str, r)) for r in mapped.collect()] == [("7", "2024-01-02", "1.2346"), ("None", "2024-02-01", "None")]
    other = pipeline.with_target_columns(rows.select("code"), "fund_master", {"code": "amfi_code"})
    pipeline.load_tables(spark, {"fund_master": other}, out)
    stored = spark.read.parquet(f"{out}/fund_master").where("amfi_code = 7").first()
    assert (stored["scheme_name"], stored["exit_load_pct"]) == (None, D("0.00"))
