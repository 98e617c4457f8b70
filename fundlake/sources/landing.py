"""Readers for landed datasets.

A landing folder holds one dataset per table name, as Parquet
(``<name>.parquet``) or as header CSV (``<name>.csv``). Datasets are read
with their declared schema, never inferred, so a scan is lazy, pruned and
pushed down by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.schemas import DATASETS, RAW_DDL, raw_schema


def _path(root: str, name: str, ext: str) -> str:
    return f"{root.rstrip('/')}/{name}.{ext}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_csv(spark: SparkSession, path: str, name: str | None = None, infer: bool = False) -> DataFrame:
    """Header CSV with an empty field as NULL, typed by the declared schema of ``name``.

    Columns are matched by header name, so their order in the file does not
    matter; a value that does not fit its declared type becomes NULL. A
    declared column missing from the file is NULL, except ``line_no``, which
    is then the row's place in the landing: files by name, rows in file order.
    ``infer=True`` infers types instead, for profiling unknown files only.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if infer or name is None:
        return reader.option("inferSchema", True).csv(path)
    text = reader.csv(path)
    declared = raw_schema(name).names
    if "line_no" in declared and "line_no" not in text.columns:
        text = _numbered_rows(text)
    cols = []
    for field in raw_schema(name).fields:
        if field.name in text.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def _numbered_rows(text: DataFrame) -> DataFrame:
    """``text`` with ``line_no``: 1, 2, ... over its files by name, whatever order they are read in.

    A scan task reads its pieces of files one after the other, so ids that rise
    within a task count the rows of each piece. Only one row per piece is sorted.
    """
    piece = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    rows = text.select("*", *piece, F.monotonically_increasing_id().alias("_id"))
    pieces = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_file", "_start", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = rows.join(offsets, ["_file", "_start"]).withColumn("line_no", F.col("_id") + F.col("_shift") + 1)
    return numbered.select(*text.columns, "line_no")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All existing paths that match a pattern of the file system, in order."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath) or []
    return sorted(str(status.getPath()) for status in found)


def locate(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """(format, path) of dataset ``name`` in ``root``: ``<name>.parquet``, ``<name>.csv`` or ``NN_<name>.csv``."""
    parquet = _path(root, name, "parquet")
    if path_exists(spark, parquet):
        return "parquet", parquet
    csv = _path(root, name, "csv")
    if path_exists(spark, csv):
        return "csv", csv
    numbered = matching_paths(spark, f"{root.rstrip('/')}/[0-9][0-9]_{name}.csv")
    if len(numbered) > 1:
        raise ValueError(f"several files for dataset {name!r}: {', '.join(numbered)}; put them in one folder {name}.csv")
    if numbered:
        return "csv", numbered[0]
    return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed dataset by table name, Parquet preferred over CSV."""
    found = locate(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"dataset {name!r} not found under {root}")
    fmt, path = found
    if fmt == "parquet":
        reader = spark.read.schema(raw_schema(name)) if name in RAW_DDL else spark.read
        return reader.parquet(path)
    return read_csv(spark, path, name)


def discover(spark: SparkSession, root: str, names: Iterable[str] = DATASETS) -> list[str]:
    """Registered dataset names present in the landing folder, in registry order."""
    return [name for name in names if locate(spark, root, name) is not None]


def read_datasets(spark: SparkSession, root: str, names: Iterable[str] = DATASETS) -> dict[str, DataFrame]:
    """Every registered dataset present in ``root``; missing ones are skipped."""
    return {name: read_table(spark, root, name) for name in discover(spark, root, names)}
