"""Pair overlap and clusters against brute force over every pair of schemes."""

import datetime as dt
import random
from decimal import Decimal as D
from itertools import combinations

import pyarrow as pa
import pytest

from fundlake.operators import shared_weight
from fundlake.plans.portfolio import fund_overlap_clusters, fund_pair_overlap
from fundlake.schemas import clean_schema

DAY = dt.date(2024, 3, 31)


def random_holdings(seed, schemes=14, stocks=12):
    rng = random.Random(seed)
    rows = []
    for code in range(1, schemes + 1):
        for sym in rng.sample(range(stocks), rng.randint(1, 8)):
            weight = D(rng.randint(-2, 4000)) / 100
            rows.append((code, f"S{sym}", f"Stock {sym}", "IT", weight, None, None, DAY))
            if rng.random() < 0.2:  # a repeated symbol row for the same scheme, other weight
                rows.append((code, f"S{sym}", f"Stock {sym}", "IT", D(rng.randint(0, 4000)) / 100, None, None, DAY))
        if rng.random() < 0.3:  # a row on another date, to be ignored
            rows.append((code, "S0", "Stock 0", "IT", D("50"), None, None, dt.date(2023, 12, 31)))
    # One scheme with only non-positive weights: not a node.
    rows.append((99, "S1", "Stock 1", "IT", D("0"), None, None, DAY))
    return rows


def brute_pairs(rows, threshold):
    weights = {}
    for code, sym, _, _, w, _, _, day in rows:
        if day == DAY and w is not None and w > 0:
            weights.setdefault(code, {})
            weights[code][sym] = max(weights[code].get(sym, D(0)), w)
    out = {}
    for a, b in combinations(sorted(weights), 2):
        shared = set(weights[a]) & set(weights[b])
        if shared:
            overlap = sum(min(weights[a][s], weights[b][s]) for s in shared)
            if overlap >= threshold:
                out[(a, b)] = (len(shared), overlap)
    return weights, out


def test_pair_overlap_matches_brute_force(spark):
    for seed in range(4):
        rows = random_holdings(seed)
        ph = spark.createDataFrame(rows, clean_schema("portfolio_holdings"))
        for threshold in (0, 25, 40):
            _, want = brute_pairs(rows, threshold)
            got = {(r["amfi_code_a"], r["amfi_code_b"]): (r["common_stocks"], r["overlap_pct"])
                   for r in fund_pair_overlap(ph, threshold).collect()}
            assert got == want, (seed, threshold)


def test_clusters_match_union_find(spark):
    rows = random_holdings(7, schemes=20)
    ph = spark.createDataFrame(rows, clean_schema("portfolio_holdings"))
    weights, pairs = brute_pairs(rows, 30)
    parent = {c: c for c in weights}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for c in weights:
        members.setdefault(find(c), []).append(c)
    want = {c: (min(members[find(c)]), len(members[find(c)])) for c in weights}
    got = {r["amfi_code"]: (r["cluster_id"], r["cluster_size"]) for r in fund_overlap_clusters(ph, 30).collect()}
    assert got == want


def test_pairs_below_the_threshold_never_become_rows(spark):
    # 300 schemes hold one popular stock: 44850 pairs share it, three of them enough of it.
    rows = [(code, "POPULAR", "Popular", "IT", D("30") if code in (7, 70, 170) else D("1.25"), None, None, DAY) for code in range(300)]
    pairs = fund_pair_overlap(spark.createDataFrame(rows, clean_schema("portfolio_holdings")))
    assert sorted(map(tuple, pairs.collect())) == [(a, b, 1, D("30.00")) for a, b in ((7, 70), (7, 170), (70, 170))]
    # The only join picks the latest date; schemes are not joined on their stocks.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == plan.count("Join LeftSemi") == 1


@pytest.mark.parametrize("high", [0, 1])
def test_small_tables_of_columns_give_all_pairs(monkeypatch, high):
    monkeypatch.setattr(shared_weight, "CELLS", 90)
    weights, pairs = brute_pairs(random_holdings(11, schemes=40), 30)
    block = {code: code % 2 * high for code in weights}
    group = pa.Table.from_pylist([
        {"owner": code, "block": block[code], "low": 0, "high": high, "items": list(held), "weights": [int(w * 100) for w in held.values()]}
        for code, held in weights.items()
    ])
    want = {(*pair, n, int(w * 100)) for pair, (n, w) in pairs.items() if not high or block[pair[0]] != block[pair[1]]}
    found = [row for part in shared_weight._pairs(group, 3000, False) for row in zip(*(c.tolist() for c in part), strict=True)]
    assert len(found) == len(want) > 20 and set(found) == want


@pytest.mark.parametrize("high", [0, 1])
def test_links_connect_what_all_pairs_connect(high):
    # 60 schemes in two groups that hold the same stock each: 870 pairs, of which a chain of 58 is enough.
    group = pa.Table.from_pylist([
        {"owner": n, "block": n // 2 % 2 * high, "low": 0, "high": high, "items": ["odd" if n % 2 else "even"], "weights": [6000]} for n in range(60)
    ])
    parts = list(range(60))
    links = [pair for part in shared_weight._pairs(group, 5000, True) for pair in zip(part[0].tolist(), part[1].tolist(), strict=True)]
    for a, b in links:
        parts = [parts[a] if p == parts[b] else p for p in parts]
    assert len(links) == 58 and len(set(parts)) == 2 and len(set(parts[::2])) == 1
