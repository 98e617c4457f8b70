"""Streaming jobs: restarts lose nothing and add nothing; results equal the batch jobs."""

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlake.plans.catalog import Landing
from fundlake.plans.cleaners import clean_investor_transactions
from fundlake.streaming.ingest import daily_flows_stream, ingest_transactions, merge_nav_feed_stream, read_batches


def land_in_parts(raw, folder, parts):
    """Split ``raw`` into ``parts`` single-file datasets in arrival order (a made-up arrival for the test)."""
    order = [c for c in ("received_at", "fetched_at") if c in raw.columns]
    ordered = raw.withColumn("_k", F.ntile(parts).over(Window.orderBy(*order))).cache()
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ordered.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(part, landing, name):
    """Copy the one data file of a staged part into the landing folder as ``name``."""
    os.makedirs(landing, exist_ok=True)
    (data_file,) = glob.glob(f"{part}/part-*.parquet")
    shutil.copy(data_file, f"{landing}/{name}.parquet")


def test_transaction_ingest_survives_restart(spark, data_dir):
    raw = Landing(spark, f"{data_dir}/odd").raw("investor_transactions")
    work = tempfile.mkdtemp(prefix="fundlake-test-")
    source, target, ckpt = f"{work}/landing", f"{work}/clean", f"{work}/ckpt"
    parts = land_in_parts(raw, f"{work}/staged", 3)
    arrive(parts[0], source, "f1")
    ingest_transactions(spark, source, target, ckpt, max_files_per_trigger=1)
    # Stop, then restart twice with nothing new: no duplicate rows.
    ingest_transactions(spark, source, target, ckpt, max_files_per_trigger=1)
    for i, part in enumerate(parts[1:], start=2):
        arrive(part, source, f"f{i}")
    ingest_transactions(spark, source, target, ckpt, max_files_per_trigger=1)
    got = Counter(map(tuple, read_batches(spark, target).collect()))
    want = Counter(map(tuple, clean_investor_transactions(raw).table.collect()))
    assert got == want


def test_daily_flows_stream_equals_batch_aggregate(spark, data_dir):
    raw = Landing(spark, f"{data_dir}/odd").raw("investor_transactions")
    work = tempfile.mkdtemp(prefix="fundlake-test-")
    parts = land_in_parts(raw, f"{work}/staged", 2)
    source, target, ckpt = f"{work}/landing", f"{work}/daily", f"{work}/ckpt"
    arrive(parts[0], source, "f1")
    daily_flows_stream(spark, source, target, ckpt)
    arrive(parts[1], source, "f2")
    daily_flows_stream(spark, source, target, ckpt)
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(target).collect()}
    tx = clean_investor_transactions(raw).table
    want = {
        (r[0], r[1]): (r[2], r[3])
        for r in tx.groupBy("transaction_date", "transaction_type")
        .agg(F.count(F.lit(1)), F.sum("amount_inr").cast("decimal(24,2)"))
        .collect()
    }
    assert got == want
