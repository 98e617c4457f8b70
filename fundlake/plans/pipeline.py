"""End-to-end batch jobs: clean a landing folder, load target tables, apply key changes.

Every job writes its outputs under an output folder given by the caller and
reads them back for verification, so reported counts are counts of what was
actually stored, and downstream work starts from stored data (short lineage).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import parse_day_or_month
from fundlake.operators.audit import union_all
from fundlake.operators.cleaning import keep_first
from fundlake.operators.validation import enforce_contract, referential_integrity_report
from fundlake.plans.cleaners import CLEANERS, Cleaned
from fundlake.plans.targets import target_contract
from fundlake.schemas import AUDIT_DDL, DATASETS, FUND_CHILDREN, clean_schema
from fundlake.session import checkpoint_dir
from fundlake.sinks.tables import (
    SAVE_MODES,
    record_landing,
    table_path,
    target_defaults,
    with_defaults,
    write_audit,
    write_clean,
    write_partitioned_by_scheme,
)
from fundlake.sources.landing import discover, path_exists, read_table
from fundlake.sources.nav_feed import feed_batch, flatten_nav_feed, insert_if_absent, rejected_documents

# Date column of each landed dataset, parsed by the light cleaner.
DATE_COLUMNS = {
    "fund_master": "launch_date",
    "nav_history": "date",
    "aum_by_fund_house": "date",
    "monthly_sip_inflows": "month",
    "category_inflows": "month",
    "industry_folio_count": "month",
    "investor_transactions": "transaction_date",
    "portfolio_holdings": "portfolio_date",
    "benchmark_indices": "date",
}

# Column order the stored clean tables are sorted by within each file, so the
# per-row-group min/max statistics let a scan for one scheme or a date range
# skip the rest of the file.
STORAGE_ORDER = {
    "nav_history": ("amfi_code", "nav_date"),
    "benchmark_indices": ("index_name", "index_date"),
    "portfolio_holdings": ("amfi_code", "portfolio_date"),
    "investor_transactions": ("amfi_code", "transaction_date"),
}


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


# --- full cleaning run ----------------------------------------------------------------------------


def _store_clean(spark: SparkSession, cleaned: Cleaned, out: str) -> DataFrame:
    """Write a clean table in its storage order; the stored table."""
    name, table = cleaned.name, cleaned.table
    if name in STORAGE_ORDER:
        table = table.sortWithinPartitions(*STORAGE_ORDER[name])
    return spark.read.schema(clean_schema(name)).parquet(write_clean(table, out, name))


def clean_dataset(spark: SparkSession, landing: str, name: str, out: str) -> DataFrame:
    """Clean one dataset into ``out/cleaned_<name>``, its audit trail and report beside it; the stored table."""
    cleaned = CLEANERS[name](read_table(spark, landing, name))
    stored = _store_clean(spark, cleaned, out)
    write_audit(cleaned.audit_over(stored), out)
    return stored


def run_cleaning(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Clean every registered dataset present in ``landing`` into ``out``.

    Missing datasets are skipped. Each clean table is written as
    ``cleaned_<dataset>``; then the referential integrity of the written
    tables is checked (reported, never blocking) and the audit trail is
    written as JSON records plus a per-dataset report. Returns rows in and
    out per dataset, counted on the written tables.
    """
    names = discover(spark, landing)
    record_landing(spark, out, landing)
    raws = {n: read_table(spark, landing, n) for n in names}
    cleaners = {n: CLEANERS[n](raws[n]) for n in names}
    stored = {n: _store_clean(spark, cleaners[n], out) for n in names}
    audits = [cleaners[n].audit_over(stored[n]) for n in names]
    if "fund_master" in stored:
        children = {c: stored[c] for c in FUND_CHILDREN if c in stored}
        if children:
            integrity = referential_integrity_report(stored["fund_master"], children).select(
                F.col("child").alias("dataset"),
                F.lit("amfi_code").alias("column"),
                F.col("status").alias("action"),
                F.concat(F.col("orphan_codes").cast("string"), F.lit(" scheme codes missing from fund_master")).alias(
                    "details"
                ),
                F.col("orphan_codes").alias("rows_affected"),
                F.lit(1000).alias("step"),
            )
            audits.append(integrity)
    if audits:
        write_audit(union_all(audits), out)
    rows = [
        _count(raws[n], "rows_in")
        .crossJoin(_count(stored[n], "rows_out"))
        .select(
            F.lit(n).alias("dataset"),
            "rows_in",
            "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        )
        for n in names
    ]
    return union_all(rows)


def audit_log(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Run a full cleaning into ``out`` and return its stored audit trail, integrity findings included."""
    run_cleaning(spark, landing, out)
    schema = AUDIT_DDL + ", timestamp TIMESTAMP"
    return spark.read.schema(schema).json(table_path(out, "audit_log")).orderBy("dataset", "step")


# --- light cleaning -------------------------------------------------------------------------------


def basic_clean(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Parse each dataset's date column (no trimming) and collapse repeated rows; write and count."""
    rows = []
    for name in discover(spark, landing):
        raw = read_table(spark, landing, name)
        parsed = raw
        if name in DATE_COLUMNS:
            parsed = raw.withColumn(DATE_COLUMNS[name], parse_day_or_month(DATE_COLUMNS[name], trim=False))
        if "line_no" in parsed.columns:
            keys = [c for c in parsed.columns if c != "line_no"]
            deduped = keep_first(parsed, keys)
        else:
            deduped = parsed.dropDuplicates()
        write_clean(deduped, out, name)
        stored = spark.read.parquet(table_path(out, f"cleaned_{name}"))
        rows.append(
            _count(raw, "rows_in").crossJoin(_count(stored, "rows_out")).select(F.lit(name).alias("dataset"), "*")
        )
    return union_all(rows)


# --- NAV feed -------------------------------------------------------------------------------------

FEED_COLUMNS = ("amfi_code", "nav_date", "nav", "fetched_at")


def land_nav_feed(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Flatten feed documents into ``out/nav_feed_rows`` (one folder per scheme) and rejects into
    ``out/nav_feed_rejects``; returns the stored rows."""
    rows = flatten_nav_feed(feed)
    write_partitioned_by_scheme(rows, out, "nav_feed_rows")
    rejected_documents(feed).write.mode("overwrite").parquet(table_path(out, "nav_feed_rejects"))
    # The declared schema also serves a feed without a single usable row, which leaves no file to infer from.
    stored = spark.read.schema(rows.schema).parquet(table_path(out, "nav_feed_rows"))
    return stored.select(
        F.col("amfi_code").cast("long").alias("amfi_code"), "nav_date", "nav", "fetched_at"
    )


def append_new_navs(spark: SparkSession, feed_rows: DataFrame, stored_path: str) -> DataFrame:
    """Append feed NAVs whose (scheme, date) the stored NAV table lacks; stored rows never change.

    Returns one row: rows inserted and batch rows skipped as already stored.
    Running it again with the same rows inserts nothing.
    """
    checkpoint_dir(spark)
    batch = feed_batch(feed_rows).select("amfi_code", "nav_date", "nav")
    new = insert_if_absent(spark.read.parquet(stored_path), batch, ["amfi_code", "nav_date"])
    # Materialise the new rows before appending to the table they were compared with.
    new = new.checkpoint()
    inserted = new.count()
    new.write.mode("append").parquet(stored_path)
    total = batch.count()
    return spark.createDataFrame([(inserted, total - inserted)], "rows_inserted long, rows_skipped long")


# --- loading --------------------------------------------------------------------------------------


def load_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target_root: str, policy: str = "replace", checked: bool = False
) -> DataFrame:
    """Load clean tables into target tables, parent first; verify by counting the targets.

    Rows whose columns are all NULL are not loaded. Columns the input lacks
    get the target's defaults (:func:`target_defaults`); NULLs stay NULL. Each
    target row gets a load timestamp and a surrogate id; on append the ids
    continue after the largest stored id. ``policy`` is replace, append or
    fail (if the target exists). With ``checked`` only rows that keep their
    table's contract are loaded, and only under schemes that were loaded; the
    others go to ``<name>_quarantine`` with the rules they break.
    """
    mode = SAVE_MODES[policy]
    order = [n for n in DATASETS if n in tables] + [n for n in tables if n not in DATASETS]
    taken = [n for n in order if policy == "fail" and path_exists(spark, table_path(target_root, n))]
    if taken:
        raise ValueError(f"target tables exist already, nothing was loaded: {', '.join(taken)}")
    for name in order:
        path = table_path(target_root, name)
        defaults = target_defaults(name)
        filled = with_defaults(tables[name].dropna(how="all"), defaults)
        declared = clean_schema(name).names
        extra = [filled[c].cast(filled.select(v).schema[0].dataType).alias(c) for c, v in defaults.items() if c not in declared]
        rows = filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in clean_schema(name).fields], *extra)
        if checked:
            parent = table_path(target_root, "fund_master")
            funds = spark.read.parquet(parent) if name != "fund_master" and path_exists(spark, parent) else None
            rows, refused = enforce_contract(rows, *target_contract(name, funds))
            refused.write.mode(mode).parquet(table_path(target_root, f"{name}_quarantine"))
        offset = F.lit(0).cast("long")
        if policy == "append" and path_exists(spark, path):
            stored_max = spark.read.parquet(path).agg(F.max("surrogate_id")).first()[0]
            offset = F.lit(int(stored_max or 0)).cast("long")
        loaded = rows.withColumns(
            {"surrogate_id": F.monotonically_increasing_id() + offset + 1, "loaded_at": F.current_timestamp()}
        )
        loaded.write.mode(mode).parquet(path)
    counts = [
        _count(spark.read.parquet(table_path(target_root, n)), "row_count").select(F.lit(n).alias("table_name"), "*")
        for n in order
    ]
    return union_all(counts)


def with_target_columns(df: DataFrame, name: str, columns: Mapping[str, str] | None = None) -> DataFrame:
    """A file's rows under the column names and types of the target ``name``, ready to load.

    ``columns`` maps the file's column names to the target's; others match by
    name. Dates and months are parsed and other values cast; what does not fit
    is NULL, as are columns the file lacks, unless the target has a default.
    """
    found = {(columns or {}).get(c, c): c for c in df.columns}
    out = []
    for field in clean_schema(name).fields:
        if field.name in found:
            source = F.col(f"`{found[field.name]}`")
            is_date = field.dataType.typeName() == "date"
            value = parse_day_or_month(source.cast("string")) if is_date else source.try_cast(field.dataType)
        elif field.name in target_defaults(name):
            continue
        else:
            value = F.lit(None).cast(field.dataType)
        out.append(value.alias(field.name))
    return df.select(*out)


def quarantine_transactions(tx: DataFrame, fm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, violating rows with the sorted names of the rules they break)."""
    return enforce_contract(tx, *target_contract("investor_transactions", fm))


def load_with_quarantine(tx: DataFrame, fm: DataFrame, target_root: str, strict: bool = False) -> DataFrame:
    """Write passing transactions to the target and violators to a quarantine table.

    In strict mode nothing is written when any row violates the contract.
    Returns the stored quarantine rows.
    """
    passing, quarantined = quarantine_transactions(tx, fm)
    if strict and quarantined.limit(1).count() > 0:
        raise ValueError("transactions violate the load contract; nothing was loaded")
    passing.write.mode("overwrite").parquet(table_path(target_root, "investor_transactions"))
    q_path = table_path(target_root, "investor_transactions_quarantine")
    quarantined.write.mode("overwrite").parquet(q_path)
    return tx.sparkSession.read.parquet(q_path)


# --- scheme-code changes --------------------------------------------------------------------------


def code_change_outcomes(changes: DataFrame, fm: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Outcome of each distinct (old, new) code request and the child rows carrying the old code."""
    requests = changes.select("old_amfi_code", "new_amfi_code").distinct()
    codes = fm.select("amfi_code").distinct()
    olds = requests.select(F.col("old_amfi_code").alias("amfi_code")).distinct()
    child_codes = union_all([df.select("amfi_code") for df in children.values()])
    carried = (
        child_codes.join(olds, "amfi_code", "left_semi")
        .groupBy("amfi_code")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    known = codes.withColumn("_known", F.lit(True))
    flagged = (
        requests.join(known.withColumnRenamed("amfi_code", "old_amfi_code"), "old_amfi_code", "left")
        .join(
            known.select(F.col("amfi_code").alias("new_amfi_code"), F.col("_known").alias("_taken")),
            "new_amfi_code",
            "left",
        )
        .join(carried.withColumnRenamed("amfi_code", "old_amfi_code"), "old_amfi_code", "left")
        .withColumn("child_rows", F.coalesce(F.col("child_rows"), F.lit(0)).cast("long"))
    )
    outcome = (
        F.when(F.col("_known").isNull(), "unknown_code")
        .when(F.col("_taken").isNotNull(), "key_conflict")
        .when(F.col("new_amfi_code").isNotNull(), "updated")
        .when(F.col("child_rows") > 0, "blocked_delete")
        .otherwise("deleted")
    )
    return flagged.select("old_amfi_code", "new_amfi_code", outcome.alias("outcome"), "child_rows")


def apply_code_changes(
    outcomes: DataFrame, fm: DataFrame, children: Mapping[str, DataFrame], out: str
) -> dict[str, str]:
    """Write fund_master and children with renames cascaded and deletes applied, to new paths under ``out``.

    Blocked deletes, conflicts and unknown codes leave rows untouched. Of
    several renames of one code, or to one code, that with the smallest other
    code is applied, so no row is ever multiplied and no two schemes merge.
    """
    # Stored once: five tables are written from it.
    checkpoint_dir(fm.sparkSession)
    outcomes = outcomes.checkpoint()
    renames = (
        outcomes.where(F.col("outcome") == "updated")
        .groupBy("old_amfi_code").agg(F.min("new_amfi_code").alias("_new"))
        .groupBy("_new").agg(F.min("old_amfi_code").alias("amfi_code"))
    )
    deletes = outcomes.where(F.col("outcome") == "deleted").select(F.col("old_amfi_code").alias("amfi_code"))

    def rename(df: DataFrame) -> DataFrame:
        return (
            df.join(renames, "amfi_code", "left")
            .withColumn("amfi_code", F.coalesce(F.col("_new"), F.col("amfi_code")))
            .select(*df.columns)
        )

    paths = {}
    fm_new = rename(fm.join(deletes, "amfi_code", "left_anti"))
    for name, df in {"fund_master": fm_new, **{n: rename(d) for n, d in children.items()}}.items():
        path = table_path(out, name)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


# --- reporting model ------------------------------------------------------------------------------


def date_key(c: str) -> F.Column:
    return F.date_format(c, "yyyyMMdd").cast("int")


def star_schema(
    fm: DataFrame, sp: DataFrame, nav: DataFrame, tx: DataFrame, ph: DataFrame
) -> dict[str, DataFrame]:
    """Fund and date dimensions with four fact tables keyed by amfi_code and date_key."""
    dim_fund = fm
    bounds = (
        nav.select(F.col("nav_date").alias("d"))
        .unionByName(tx.select(F.col("transaction_date").alias("d")))
        .unionByName(ph.select(F.col("portfolio_date").alias("d")))
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    dim_date = days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        F.last_day("date").alias("month_end"),
    )
    fact_nav = nav.select("amfi_code", date_key("nav_date").alias("date_key"), "nav")
    fact_transactions = tx.select(
        "investor_id",
        "amfi_code",
        date_key("transaction_date").alias("date_key"),
        "transaction_type",
        "amount_inr",
        "state",
        "city",
        "city_tier",
        "age_group",
        "gender",
        "annual_income_lakh",
        "payment_mode",
        "kyc_status",
    )
    fact_holdings = ph.select(
        "amfi_code",
        date_key("portfolio_date").alias("date_key"),
        "stock_symbol",
        "stock_name",
        "sector",
        "weight_pct",
        "market_value_cr",
        "current_price_inr",
    )
    fact_performance = sp.select(
        "amfi_code",
        "return_1yr_pct",
        "return_3yr_pct",
        "return_5yr_pct",
        "benchmark_3yr_pct",
        "alpha",
        "beta",
        "sharpe_ratio",
        "sortino_ratio",
        "std_dev_ann_pct",
        "max_drawdown_pct",
        "aum_crore",
        "expense_ratio_pct",
        "morningstar_rating",
    )
    return {
        "dim_fund": dim_fund,
        "dim_date": dim_date,
        "fact_nav": fact_nav,
        "fact_transactions": fact_transactions,
        "fact_holdings": fact_holdings,
        "fact_performance": fact_performance,
    }


def build_star_schema(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write the star schema under ``out``; returns rows per written table."""
    model = star_schema(
        tables["fund_master"],
        tables["scheme_performance"],
        tables["nav_history"],
        tables["investor_transactions"],
        tables["portfolio_holdings"],
    )
    for name, df in model.items():
        df.write.mode("overwrite").parquet(table_path(out, name))
    return union_all(
        [
            _count(spark.read.parquet(table_path(out, n)), "row_count").select(F.lit(n).alias("table_name"), "*")
            for n in model
        ]
    )
