"""Profiling of landed datasets: shape, missing values, distinct values, frequencies, statistics.

Each report is one aggregation per table (all columns at once), unpivoted
afterwards, so a table is scanned once whatever its width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numeric import share_pct
from fundlake.operators.audit import union_all


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, rows (repeats included) and columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([table_shape(n, df) for n, df in tables.items()]).orderBy("table_name")


def schema_report(df: DataFrame) -> DataFrame:
    """Column names and types of a table, in declared order."""
    fields = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(fields, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN")


def first_rows(df: DataFrame, n: int = 5, order: str | None = "line_no") -> DataFrame:
    """The first ``n`` rows in landing order (by ``order`` when the table has it)."""
    if order and order in df.columns:
        return df.orderBy(order).limit(n)
    return df.limit(n)


def table_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column names and types of every table."""
    return union_all([schema_report(df).select(F.lit(n).alias("table_name"), "*") for n, df in tables.items()])


def table_heads(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` rows of every table in landing order, each as JSON."""
    heads = [first_rows(df, n).select(F.lit(t).alias("table_name"), F.to_json(F.struct("*")).alias("row")) for t, df in tables.items()]
    return union_all(heads)


def missing_values(name: str, df: DataFrame) -> DataFrame:
    """(table, column, NULL count, NULL %) for every column holding a NULL; one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return (
        df.agg(*aggs)
        .select("_rows", F.inline(pairs))
        .where(F.col("null_count") > 0)
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "null_count",
            share_pct(F.col("null_count"), F.col("_rows"), 2, 5).alias("null_pct"),
        )
    )


def missing_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([missing_values(n, df) for n, df in tables.items()]).orderBy("table_name", "column_name")


def _unpivot_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def distinct_value_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column (NULL included as a value) with the column's non-NULL cardinality."""
    values = _unpivot_values(df, cols).distinct()
    card = values.groupBy("column_name").agg(F.count("value").alias("distinct_count"))
    return values.join(card, "column_name").orderBy("column_name", F.asc_nulls_last("value"))


def value_counts(table: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies of non-NULL values per column, most frequent first."""
    return (
        _unpivot_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "frequency")
    )


def percentiles_of_counts(counts: DataFrame, percentiles: Sequence[float]) -> DataFrame:
    """One row with the array ``bounds``: exact interpolated percentiles of numbers given as (value, n).

    Each percentile lies between the values of two neighbouring ranks. A rank
    is looked up among the counts per whole number first, then among the
    values that share its whole part, so no task sorts all distinct values.
    Without any value the bounds are NULL.
    """
    valued = counts.withColumn("whole", F.floor("value"))
    by_whole = valued.groupBy("whole").agg(F.sum("n").alias("n")).withColumns(
        {"upto": F.sum("n").over(Window.orderBy("whole")), "total": F.sum("n").over(Window.partitionBy())}
    )
    ranks = []
    for i, p in enumerate(percentiles):
        position = (F.col("total") - 1) * F.lit(float(p))
        rank = F.floor(position)
        ranks.append(F.struct(F.lit(i).alias("at"), rank.alias("rank"), (rank + 1 - position).alias("share")))
        ranks.append(F.struct(F.lit(i).alias("at"), (rank + 1).alias("rank"), (position - rank).alias("share")))
    before = F.col("upto") - F.col("n")
    places = (
        by_whole.select("whole", "upto", before.alias("before"), F.inline(F.array(*ranks)))
        .where((F.col("share") > 0) & (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("upto")))
        .select("whole", "at", "share", (F.col("rank") - F.col("before")).alias("left"))
    )
    upto = F.sum("n").over(Window.partitionBy("at", "left", "share").orderBy("value"))
    found = valued.join(places, "whole").withColumn("upto", upto).where(
        (F.col("left") < F.col("upto")) & (F.col("left") >= F.col("upto") - F.col("n"))
    )
    part = F.col("share") * F.col("value").cast("double")
    return found.agg(F.array(*[F.sum(F.when(F.col("at") == i, part)) for i in range(len(percentiles))]).alias("bounds"))


def describe_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``value`` per ``key``; NULLs left out."""
    v = F.col(value).cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("_q"),
            F.max(v).alias("max"),
        )
        .select(
            key,
            "count",
            "mean",
            "std",
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
        .orderBy(key)
    )


def box_stats(df: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot data per ``key``: quartiles, whiskers at the last points within ``whisker`` IQR, outlier count."""
    v = F.col(value).cast("double")
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, v.alias("_v"))
    quart = rows.groupBy(key).agg(F.percentile("_v", [0.25, 0.5, 0.75]).alias("_q")).select(
        key, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(whisker) * iqr, F.col("q3") + F.lit(whisker) * iqr
    # Values below the low whisker are exactly those below q1 - 1.5 IQR (and
    # symmetrically above), so one pass over the joined rows gives everything.
    return (
        rows.join(quart, key)
        .groupBy(key, "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("whisker_low"),
            F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("whisker_high"),
            F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
        )
        .select(key, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
        .orderBy(key)
    )


def column_profile(name: str, df: DataFrame, n: int = 5, order: str = "line_no") -> DataFrame:
    """Per column: its place and type, how many distinct values it has, and its values in the first ``n`` rows.

    The distinct values of all columns are counted in one pass over the table.
    """
    types = [f.dataType.simpleString() for f in df.schema.fields]
    counts = df.agg(*[F.count_distinct(f"`{c}`").alias(f"n{i}") for i, c in enumerate(df.columns)])
    # A list leaves out NULLs, but not structs that hold one.
    texts = F.struct(*[F.col(f"`{c}`").cast("string").alias(f"v{i}") for i, c in enumerate(df.columns)])
    place = F.col(order) if order in df.columns else F.lit(0)
    heads = first_rows(df, n, order).agg(F.sort_array(F.collect_list(F.struct(place.alias("at"), texts.alias("row")))).alias("head"))
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(types[i]).alias("data_type"),
            F.col(f"n{i}").alias("distinct_count"), F.col(f"head.row.v{i}").alias("first_values"),
        )
        for i, c in enumerate(df.columns)
    ])
    return counts.crossJoin(heads).select(F.inline(rows))
