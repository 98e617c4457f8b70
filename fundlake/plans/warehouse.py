"""Loading all clean tables under the target tables' constraints, as one unit.

A load goes to a folder of its own and becomes current by one small record at
the end, so readers see all tables of a load or none. The register of schemes
comes first: rows of its child tables need a scheme that was loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators.audit import union_all
from fundlake.operators.validation import ContractRule, flag_rows, max_length
from fundlake.plans.pipeline import with_target_columns
from fundlake.plans.targets import TARGETS, target_contract
from fundlake.schemas import DATASETS, clean_schema
from fundlake.sinks.tables import table_path

# Longest texts of the target columns; all others hold 100 characters.
TEXT_LIMITS = {
    "scheme_name": 500, "fund_manager": 300, "stock_name": 300, "fund_house": 200, "benchmark": 200, "risk_category": 50,
    "risk_grade": 50, "payment_mode": 50, "sebi_category_code": 20, "stock_symbol": 20, "age_group": 20,
}
OTHER_TEXT = 100
KEY_RULE = "unique_key"


def _text_rules(name: str, present: set[str]) -> list[ContractRule]:
    texts = [f.name for f in clean_schema(name).fields if f.dataType.typeName() == "string"]
    rules = [max_length(f"{c}_length", c, TEXT_LIMITS.get(c, OTHER_TEXT)) for c in texts]
    return [r for r in rules if r.name not in present]


def _one_per_key(staged: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Mark the rows that break no rule but share their key with the one that stays: the least in all its columns.

    The choice is an aggregation, so copies of a hot key are reduced before they are exchanged.
    """
    columns = [c for c in staged.columns if c not in (*key, "failed_rules")]
    valid = staged.where(F.size("failed_rules") == 0)
    kept = valid.groupBy(*key).agg(F.min(F.struct(*columns)).alias("least")).select(F.col("least.row_id").alias("row_id"), F.lit(True).alias("stays"))
    surplus = (F.size("failed_rules") == 0) & F.col("stays").isNull()
    rules = F.when(surplus, F.array(F.lit(KEY_RULE))).otherwise(F.col("failed_rules"))
    return staged.join(kept, "row_id", "left").withColumn("failed_rules", rules).drop("stays")


def load_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    columns: Mapping[str, Mapping[str, str]] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load tables into a new load under ``root``; rows in, loaded and rejected per table.

    ``columns`` maps, per table, the input's column names to the target's;
    dates are parsed and types cast on the way. Rejected rows go to
    ``<name>_rejected`` with the names of the rules they break. Of rows that break
    no rule but share a key, one is loaded. In strict mode any rejected row
    raises ``ValueError``, and the load never becomes current.
    """
    load = uuid.uuid4().hex
    folder = table_path(root, f"loads/{load}")
    counts, funds = [], None
    order = [n for n in DATASETS if n in tables]
    for name in order:
        rows = with_target_columns(tables[name], name, (columns or {}).get(name))
        rules, references, _ = target_contract(name, funds)
        flagged = flag_rows(rows, [*rules, *_text_rules(name, {r.name for r in rules})], references)
        # Stored first: the row numbers must stay the same while one row per key is chosen.
        staging = table_path(folder, f"staged/{name}")
        flagged.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(staging)
        staged = spark.read.parquet(staging)
        if TARGETS[name].key:
            staged = _one_per_key(staged, TARGETS[name].key)
        loaded = F.size("failed_rules") == 0
        checked = table_path(folder, f"checked/{name}")
        staged.drop("row_id").withColumn("loaded", loaded).write.partitionBy("loaded").parquet(checked)
        result = spark.read.schema(flagged.withColumn("loaded", F.lit(True)).schema).parquet(checked)
        counts.append(result.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_in"),
            F.count_if("loaded").alias("rows_loaded"), F.count_if(~F.col("loaded")).alias("rows_rejected"),
        ))
        if name == "fund_master":
            funds = result.where("loaded").select("amfi_code")
    report = union_all(counts)
    if strict:
        refused = [r["table_name"] for r in report.where("rows_rejected > 0").collect()]
        if refused:
            raise ValueError(f"rows break the constraints of {', '.join(refused)}; nothing was loaded")
    current = spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at"))
    current.coalesce(1).write.mode("append").parquet(table_path(root, "current"))
    return report


def loaded_table(spark: SparkSession, root: str, name: str, rejected: bool = False) -> DataFrame:
    """A table of the current load under ``root``, or the rows it rejected with ``failed_rules``."""
    load = spark.read.parquet(table_path(root, "current")).agg(F.max_by("load", "loaded_at")).first()[0]
    schema = T.StructType([*clean_schema(name), T.StructField("failed_rules", T.ArrayType(T.StringType())), T.StructField("loaded", T.BooleanType())])
    rows = spark.read.schema(schema).parquet(table_path(root, f"loads/{load}/checked/{name}"))
    return rows.where(~F.col("loaded")).drop("loaded") if rejected else rows.where("loaded").drop("loaded", "failed_rules")
