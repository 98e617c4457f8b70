"""Each report against its reference SQL run by DuckDB over the same raw tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from fundlake.plans.jobs import JOBS
from fundlake.plans.sql import names, reference_sql
from fundlake.schemas import RAW_DDL


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    # Floats are compared with a tolerance below; coarse rounding only orders the rows.
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, v) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def assert_same_rows(got, want):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_DDL:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{table}.parquet')")
    return con


# Reports that are empty on well-covered data (every registered scheme has NAVs).
MAY_BE_EMPTY = {"fund_nav_coverage"}


@pytest.mark.parametrize("name", names())
def test_report_matches_reference_sql(spark, data_dir, duck, name):
    got = JOBS[name](spark, f"{data_dir}/sf0.01").collect()
    want = duck.execute(reference_sql(name)).fetchall()
    assert len(got) > 0 or name in MAY_BE_EMPTY
    assert_same_rows(got, want)
