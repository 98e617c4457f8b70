"""Landing order, refused ambiguities, loader defaults and conflicting code changes."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundlake.functions.numeric import share_pct
from fundlake.operators.graph import connected_components
from fundlake.plans import pipeline
from fundlake.plans.catalog import Landing
from fundlake.schemas import clean_schema
from fundlake.sinks.tables import record_landing
from fundlake.sources.landing import read_csv, read_table


def _folder():
    return tempfile.mkdtemp(prefix="fundlake-test-")


def test_landing_order_follows_file_names_not_sizes(spark):
    folder = _folder() + "/nav_history.csv"
    os.mkdir(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("amfi_code,date,nav\n1,2024-01-01,10\n1,2024-01-02,11\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("amfi_code,date,nav\n" + "".join(f"1,2024-01-01,{n}\n" for n in range(99, 5000)))
    rows = read_csv(spark, folder, "nav_history").orderBy("line_no").select("line_no", "nav").collect()
    assert [r.line_no for r in rows] == list(range(1, 4904))
    assert [float(r.nav) for r in rows[:3]] == [10.0, 11.0, 99.0]


def test_several_numbered_files_are_refused(spark):
    folder = _folder()
    for number in ("01", "02"):
        with open(f"{folder}/{number}_nav_history.csv", "w") as f:
            f.write("amfi_code,date,nav\n1,2024-01-01,10\n")
    with pytest.raises(ValueError, match="several files"):
        read_table(spark, folder, "nav_history")


def test_clean_tables_of_another_landing_are_refused(spark):
    run = _folder()
    record_landing(spark, run, "/landing/one/")
    assert Landing(spark, "/landing/one", run).cleaned_root == run
    with pytest.raises(ValueError, match="not of"):
        Landing(spark, "/landing/two", run)


def test_share_rounds_once(spark):
    row = spark.range(1).select(share_pct(F.lit(500), F.lit(1_000_001), 1, 4).alias("x")).first()
    assert float(row.x) == 0.0


def test_loader_keeps_given_defaults_and_drops_empty_rows(spark):
    given = spark.createDataFrame(
        [(1, datetime.date(2020, 1, 1)), (None, None)], "amfi_code long, as_of_date date"
    )
    missing = [f for f in clean_schema("scheme_performance").fields if f.name != "amfi_code"]
    table = given.select("amfi_code", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing], "as_of_date")
    out = _folder()
    pipeline.load_tables(spark, {"scheme_performance": table}, out)
    rows = spark.read.parquet(f"{out}/scheme_performance").collect()
    assert [(r.amfi_code, r.as_of_date) for r in rows] == [(1, datetime.date(2020, 1, 1))]
    with pytest.raises(ValueError, match="nothing was loaded"):
        pipeline.load_tables(spark, {"scheme_performance": table}, out, policy="fail")


def test_conflicting_renames_never_multiply_rows(spark):
    fm = spark.createDataFrame([(1,), (2,), (3,)], "amfi_code long")
    nav = spark.createDataFrame([(1, 5), (1, 6), (2, 7)], "amfi_code long, x int")
    changes = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "old_amfi_code long, new_amfi_code long")
    outcomes = pipeline.code_change_outcomes(changes, fm, {"nav": nav})
    paths = pipeline.apply_code_changes(outcomes, fm, {"nav": nav}, _folder())
    assert sorted(map(tuple, spark.read.parquet(paths["nav"]).collect())) == [(2, 7), (10, 5), (10, 6)]


def test_empty_feed_gives_no_rows(spark):
    feed = spark.createDataFrame([(1, "{broken", datetime.datetime(2024, 1, 1))], "amfi_code long, payload string, fetched_at timestamp")
    assert pipeline.land_nav_feed(spark, feed, _folder()).count() == 0


def test_long_path_is_one_component(spark):
    edges = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [r.component for r in connected_components(spark.range(300), edges).select("component").distinct().collect()] == [0]


def test_audit_trail_holds_integrity_findings(spark, data_dir):
    trail = pipeline.audit_log(spark, f"{data_dir}/sf0.001", _folder())
    found = {r.dataset for r in trail.where("details like '%missing from fund_master%'").collect()}
    assert "nav_history" in found and "investor_transactions" in found
