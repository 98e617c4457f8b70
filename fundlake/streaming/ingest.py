"""Structured Streaming jobs over landing folders that receive new files.

All three jobs read a file source incrementally and keep their progress in a
checkpoint folder, so a stopped query resumes after its last committed
micro-batch. Sinks are made idempotent per batch id: a batch that is
re-executed after a failure overwrites exactly the output it wrote before,
so nothing is lost or written twice.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.operators.audit import Rule, findings
from fundlake.operators.cleaning import in_set
from fundlake.plans.cleaners import CANONICAL_TYPES, kept_transactions, normalize_transactions
from fundlake.schemas import clean_schema, raw_schema
from fundlake.session import checkpoint_dir
from fundlake.sinks.tables import table_path
from fundlake.sources.landing import path_exists
from fundlake.sources.nav_feed import feed_batch, flatten_nav_feed, insert_if_absent, rejected_documents

BASE_BATCH = -1


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the landed dataset ``name`` at ``path`` (a folder of files, or one file)."""
    source = path
    if not _is_dir(spark, path):
        # The file source lists folders; an exact-name pattern lists just this file.
        source = f"{posixpath.dirname(path)}/{{{posixpath.basename(path)}}}"
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_path(root: str, batch_id: int) -> str:
    return table_path(root, f"batch_id={batch_id}")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# --- transactions: clean and append ---------------------------------------------------------------


def transaction_batch_audit(normalized: DataFrame, batch_id: int) -> DataFrame:
    """Per-batch counts of rows in, rows kept and rows dropped per rule."""
    date_ok, amount_ok = F.col("_date_ok"), F.col("_amount_ok")
    rules = [
        Rule("*", "ROWS_IN", F.count(F.lit(1)), "{n} rows arrived", always=True),
        Rule("transaction_date", "DROP_INVALID_DATE", F.count_if(~date_ok), "{n} rows left out: transaction date names no calendar day"),
        Rule(
            "transaction_type",
            "ENUM_VIOLATION",
            F.count_if(date_ok & ~in_set(F.col("transaction_type"), CANONICAL_TYPES)),
            "{n} rows have a transaction type outside the known ones",
        ),
        Rule("amount_inr", "DROP_NON_POSITIVE", F.count_if(date_ok & ~amount_ok), "{n} rows left out: amount missing or not above zero"),
        Rule("*", "ROWS_KEPT", F.count_if(date_ok & amount_ok), "{n} rows appended", always=True),
    ]
    return findings("investor_transactions", normalized, rules).withColumn("batch_id", F.lit(batch_id).cast("long"))


def ingest_transactions(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Clean arriving transactions and append each micro-batch to ``target`` exactly once.

    Rows are cleaned independently (same rules as the batch cleaner), so
    batch boundaries do not change the result; late rows are accepted as
    they come. Batch ``n`` is written to ``target/batch_id=n`` with overwrite,
    and its audit counts to ``target/../<target>_audit/batch_id=n``.
    """
    audit_root = target.rstrip("/") + "_audit"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; keep it for the callback instead of reading its files twice.
        normalized = normalize_transactions(batch).persist()
        try:
            kept_transactions(normalized).write.mode("overwrite").parquet(_batch_path(target, batch_id))
            audit = transaction_batch_audit(normalized, batch_id)
            audit.write.mode("overwrite").parquet(_batch_path(audit_root, batch_id))
        finally:
            normalized.unpersist()

    writer = (
        stream_source(spark, source, "investor_transactions", max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """All rows committed by a batch-partitioned streaming sink, without the columns it is partitioned by."""
    return spark.read.parquet(target).drop("batch_id", "nav_year")


# --- NAV feed: insert-if-absent -------------------------------------------------------------------


def _write_navs(navs: DataFrame, path: str) -> None:
    """Store NAVs by year, so that a batch reads only the years it touches."""
    columns = navs.select("amfi_code", "nav_date", "nav", F.year("nav_date").alias("nav_year"))
    columns.write.mode("overwrite").partitionBy("nav_year").parquet(path)


def stored_navs(spark: SparkSession, target: str, years: Sequence[int], except_batch: int) -> DataFrame:
    """The stored NAVs of these years, without those that a batch wrote itself before it was run again."""
    stored = spark.read.schema(clean_schema("nav_history").add("nav_year", "integer").add("batch_id", "long")).parquet(target)
    return stored.where(F.col("nav_year").isin(list(years)) & (F.col("batch_id") != except_batch))


def merge_nav_feed_stream(
    spark: SparkSession,
    feed_source: str,
    history: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Merge landed feed documents into the stored NAV table as they arrive; stored keys never change.

    The stored table is ``target``, partitioned by batch id and year: the NAV
    history is its base batch, each micro-batch adds the rows of keys not stored
    yet, and reads only the years that its rows fall in. Broken or empty documents go to ``<target>_rejects``. A re-executed
    batch ignores its own earlier output and overwrites it, so a restart
    never inserts a key twice.
    """
    checkpoint_dir(spark)
    if not path_exists(spark, table_path(_batch_path(target, BASE_BATCH), "_SUCCESS")):
        _write_navs(history, _batch_path(target, BASE_BATCH))
    rejects_root = target.rstrip("/") + "_rejects"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The documents feed the rows and the rejects; keep them for the callback.
        docs = batch.persist()
        try:
            rows = flatten_nav_feed(docs)
            years = [r[0] for r in rows.where("nav_date is not null").select(F.year("nav_date")).distinct().collect()]
            stored = stored_navs(spark, target, years, batch_id)
            keys = ["amfi_code", "nav_date"]
            new = insert_if_absent(stored, feed_batch(rows), keys).select("amfi_code", "nav_date", "nav")
            # Cut the plan's dependency on the stored table before overwriting one of its partitions.
            new = new.checkpoint()
            _write_navs(new, _batch_path(target, batch_id))
            rejected_documents(docs).write.mode("overwrite").parquet(_batch_path(rejects_root, batch_id))
        finally:
            docs.unpersist()

    writer = (
        stream_source(spark, feed_source, "nav_feed", max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


# --- running daily totals -------------------------------------------------------------------------


def daily_flow_totals(normalized_kept: DataFrame) -> DataFrame:
    return normalized_kept.groupBy("transaction_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount_inr").cast("decimal(24,2)").alias("amount_inr")
    )


def daily_flows_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Running per-(day, type) counts and amounts, updated by every micro-batch.

    The aggregation state lives in the checkpoint (one entry per day and
    type, so it stays small however many rows arrive); late rows update their
    own day. Each batch rewrites the complete, small result table.
    """

    def write_batch(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(target)

    rows = kept_transactions(normalize_transactions(stream_source(spark, source, "investor_transactions", max_files_per_trigger)))
    writer = (
        daily_flow_totals(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)
