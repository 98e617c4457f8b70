"""Row-changing cleaning primitives.

All are column expressions or single aggregations, so a whole cleaner is one
projection plus at most one shuffle (keep-first de-duplication).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.text import title_case, trim_ws
from fundlake.functions.util import col_of

# Canonical spellings of transaction types, keyed by their upper-case form.
TRANSACTION_TYPES = {"SIP": "SIP", "LUMPSUM": "Lumpsum", "REDEMPTION": "Redemption", "SWITCH": "Switch"}


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def strip_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing white space in ``cols`` (default: every string column)."""
    cols = list(cols) if cols is not None else string_columns(df)
    return df.withColumns({c: trim_ws(c) for c in cols})


def changed_by_trim(c: str) -> Column:
    """True for a non-NULL cell that trimming changes."""
    return col_of(c).isNotNull() & (trim_ws(c) != col_of(c))


def canonical_type(c: Column | str, mapping: Mapping[str, str] = TRANSACTION_TYPES) -> Column:
    """Upper-case, then map known spellings; unknown values stay upper-case."""
    upper = F.upper(col_of(c))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, upper), upper)


def normalize_label(c: Column | str) -> Column:
    """Trim, then title-case every run of letters."""
    return title_case(trim_ws(c))


def fix_sign_negative(c: Column | str) -> Column:
    """Minus the absolute value: repairs positive drawdowns, keeps NULL."""
    return -F.abs(col_of(c))


def _fixed_width(dt: T.DataType) -> bool:
    if isinstance(dt, T.DecimalType):
        return dt.precision <= 18
    return isinstance(
        dt,
        (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DateType,
         T.TimestampType, T.TimestampNTZType),
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the lowest ``order``; NULL keys form one group.

    One aggregation, combined map-side on every partition before the shuffle,
    so a hot key does not pile up in one task the way a per-key window sort
    would. When every carried column is fixed-width, each is taken with
    ``min_by(column, order)``, which Spark hash-aggregates; otherwise the row
    is taken as ``min(struct(order, ...))``, aggregated by sorting. Both pick
    the same row because ``order`` identifies a row (rows sharing it are copies).
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(_fixed_width(types[c]) for c in [order, *rest]):
        aggs = [F.min(order).alias(order)] + [F.min_by(c, order).alias(c) for c in rest]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def in_set(c: Column | str, allowed: Sequence[str]) -> Column:
    """True only for a non-NULL value in ``allowed`` (NULL fails)."""
    return F.coalesce(col_of(c).isin(list(allowed)), F.lit(False))


def positive(c: Column | str) -> Column:
    """True only for a non-NULL value above zero."""
    return F.coalesce(col_of(c) > 0, F.lit(False))
