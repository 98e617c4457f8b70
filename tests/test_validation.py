"""Contract rules, integrity checks and CSV landing on small hand-built rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from fundlake.operators.validation import (
    check,
    enforce_contract,
    fits_decimal,
    key_coverage_counts,
    max_length,
    missing_children,
    not_null,
    referential_integrity_report,
)
from fundlake.sinks.tables import write_clean
from fundlake.sources.landing import discover, read_datasets, read_table


def test_contract_rules_unique_and_references(spark):
    rows = [(1, "a", D("5.00")), (1, "bb", D("123456.00")), (2, None, D("-1")), (None, "toolongname", None), (3, "c", D("1"))]
    df = spark.createDataFrame(rows, "k long, name string, amount decimal(10,2)")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    rules = [not_null("k"), check("amount_positive", F.col("amount") > 0), max_length("name_length", "name", 4),
             fits_decimal("amount_precision", "amount", 5, 2)]
    passing, quarantined = enforce_contract(df, rules, {"k_exists": ("k", parent, "k")}, {"k_unique": ["k"]})
    got = {(r["k"], r["name"]): r["failed_rules"] for r in quarantined.collect()}
    assert got == {
        (1, "a"): ["k_unique"],
        (1, "bb"): ["amount_precision", "k_unique"],
        (2, None): ["amount_positive"],
        (None, "toolongname"): ["name_length", "not_null_k"],
        (3, "c"): ["k_exists"],
    }
    assert passing.count() == 0


def test_orphans_count_codes_not_rows_and_missing_children(spark):
    parent = spark.createDataFrame([(1, "A"), (2, "B")], "amfi_code long, scheme_name string")
    child = spark.createDataFrame([(1,), (9,), (9,), (9,)], "amfi_code long")
    report = referential_integrity_report(parent, {"nav_history": child}).first()
    assert (report["orphan_codes"], report["status"]) == (1, "REFERENTIAL_INTEGRITY_FAIL")
    assert [r["amfi_code"] for r in missing_children(parent, child).collect()] == [2]
    assert tuple(key_coverage_counts(parent, child).first()) == (2, 2)
    ok = referential_integrity_report(parent, {"nav_history": child.where("amfi_code = 1")}).first()
    assert ok["status"] == "REFERENTIAL_INTEGRITY_PASS"


def test_csv_landing_round_trip(spark, tmp_path):
    rows = [(1, "2024-01-02", D("10.5000"), 1), (2, "junk", None, 2)]
    nav = spark.createDataFrame(rows, "amfi_code long, date string, nav decimal(12,4), line_no long")
    path = write_clean(nav.coalesce(1), str(tmp_path), "tmp", fmt="csv")
    import os
    import shutil

    landing = tmp_path / "landing"
    landing.mkdir()
    (part,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    shutil.copy(os.path.join(path, part), landing / "nav_history.csv")
    assert discover(spark, str(landing)) == ["nav_history"]
    back = read_table(spark, str(landing), "nav_history")
    assert [tuple(r) for r in back.orderBy("line_no").collect()] == [tuple(r) for r in rows]
    assert set(read_datasets(spark, str(landing))) == {"nav_history"}


def test_csv_without_line_numbers_gets_landing_order(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = ["amfi_code,date,nav"] + [f"{i % 3},2024-01-{(i % 28) + 1:02d},{i}.5" for i in range(200)]
    (landing / "nav_history.csv").write_text("\n".join(lines) + "\n")
    df = read_table(spark, str(landing), "nav_history")
    assert df.columns == ["amfi_code", "date", "nav", "line_no"]
    rows = df.orderBy("line_no").collect()
    assert [float(r["nav"]) for r in rows] == [i + 0.5 for i in range(200)]
    assert len({r["line_no"] for r in rows}) == 200


def test_numbered_csv_with_columns_in_any_order(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "05_category_inflows.csv").write_text(
        "net_inflow_crore,month,category\n12.5,2024-01, Large Cap\nnot a number,2024-02,Mid Cap\n")
    assert discover(spark, str(landing)) == ["category_inflows"]
    rows = [tuple(r) for r in read_table(spark, str(landing), "category_inflows").collect()]
    assert rows == [("2024-01", " Large Cap", D("12.50")), ("2024-02", "Mid Cap", None)]
