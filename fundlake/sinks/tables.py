"""Writers for clean tables, audit trails and load targets.

Every writer produces Parquet (or JSON for the audit trail) under a folder
given by the caller; nothing is written elsewhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import name_slug

# Save modes by their load-policy names.
SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each default column that ``df`` lacks; columns it has, NULLs included, are kept."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def target_defaults(name: str) -> dict[str, Column]:
    """Values a target table fills in for columns its input does not have."""
    defaults = {
        "fund_master": {"exit_load_pct": F.lit(0).cast("decimal(5,2)")},
        "scheme_performance": {"as_of_date": F.current_date()},
    }
    return defaults.get(name, {})


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_clean(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write a clean dataset as ``cleaned_<name>`` (Parquet, or CSV with a header)."""
    path = table_path(root, f"cleaned_{name}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def record_landing(spark: SparkSession, root: str, landing: str) -> None:
    """Note in a cleaning run's output which landing folder it cleaned."""
    note = spark.range(1).select(F.lit(landing.rstrip("/")).alias("landing"))
    note.write.mode("overwrite").parquet(table_path(root, "cleaned_from"))


def cleaned_landing(spark: SparkSession, root: str) -> str:
    """The landing folder whose clean tables ``root`` holds."""
    return spark.read.schema("landing string").parquet(table_path(root, "cleaned_from")).first()["landing"]


def write_partitioned_by_scheme(df: DataFrame, root: str, name: str) -> str:
    """One folder per scheme code (``amfi_code=<code>``).

    Rows are rebalanced by scheme before writing so each scheme lands in few
    files; adaptive execution splits a scheme that holds a large share of rows
    over several tasks instead of one.
    """
    path = table_path(root, name)
    df.hint("rebalance", "amfi_code").write.mode("overwrite").partitionBy("amfi_code").parquet(path)
    return path


def write_per_scheme_name(df: DataFrame, root: str, name: str, name_col: str = "scheme_name") -> str:
    """One folder per scheme named by its slug (lower case, blanks as underscores): ``scheme=<slug>``."""
    path = table_path(root, name)
    slugged = df.withColumn("scheme", name_slug(name_col)).drop(name_col)
    slugged.hint("rebalance", "scheme").write.mode("overwrite").partitionBy("scheme").parquet(path)
    return path


def write_audit(audit: DataFrame, root: str) -> tuple[str, str]:
    """The audit trail as JSON records, and a per-dataset report in step order.

    The report is built from the stored records, so the findings are
    evaluated once.
    """
    stamped = audit.withColumn("timestamp", F.current_timestamp())
    records = table_path(root, "audit_log")
    stamped.orderBy("dataset", "step").write.mode("overwrite").json(records)
    stored = audit.sparkSession.read.schema(stamped.schema).json(records)
    report = (
        stored.groupBy("dataset")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "column", "action", "details", "rows_affected"))).alias(
                "findings"
            )
        )
        .orderBy("dataset")
    )
    report_path = table_path(root, "audit_report")
    report.write.mode("overwrite").json(report_path)
    return records, report_path
