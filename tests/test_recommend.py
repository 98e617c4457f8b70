"""Recommendations against a brute-force ranking over every scheme of the segment."""

import datetime as dt
import random
from decimal import Decimal as D

from fundlake.plans.recommend import recommend_funds
from fundlake.schemas import clean_schema


def test_recommendations_match_brute_force(spark):
    rng = random.Random(3)
    schemes = list(range(1, 16))
    fm = spark.createDataFrame(
        [(c, "H", f"Scheme {c}", "Equity", "LC", "Direct", None, None, D("1"), None, 1, 1, None, "High", None)
         for c in schemes[:-2]],  # the last two codes are unknown to the register
        clean_schema("fund_master"),
    )
    rows = []
    for i in range(40):
        inv = f"I{i}"
        age = rng.choice(["18-25", "26-35", None])
        for n in range(rng.randint(1, 6)):
            code = rng.choice(schemes)
            income = D(rng.choice(["3", "10", "40"]))
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
            rows.append((inv, day, code, "SIP", D("100"), "S", "C", "T30", age, "Male", income, "Upi", "Verified",
                         dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)))
    tx = spark.createDataFrame(rows, clean_schema("investor_transactions"))
    got = {}
    for r in recommend_funds(tx, fm, k=3).collect():
        got.setdefault(r["investor_id"], []).append((r["recommendation_rank"], r["amfi_code"]))

    def band(x):
        return "Low (<5L)" if x < 5 else "Middle (5-15L)" if x < 15 else "Upper-Middle (15-30L)" if x < 30 else "High (30L+)"

    latest, held = {}, {}
    for inv, _day, code, *_rest in rows:
        held.setdefault(inv, set()).add(code)
    for r in rows:
        key = (r[1], r[13])
        if r[0] not in latest or key > latest[r[0]][0]:
            latest[r[0]] = (key, (r[8], band(r[10])))
    segment = {inv: v[1] for inv, v in latest.items()}
    registered = set(schemes[:-2])
    popularity = {}
    for inv, codes in held.items():
        for c in codes & registered:
            popularity.setdefault(segment[inv], {}).setdefault(c, 0)
            popularity[segment[inv]][c] += 1
    for inv in held:
        ranked = sorted(popularity.get(segment[inv], {}).items(), key=lambda kv: (-kv[1], kv[0]))
        want = [c for c, _ in ranked if c not in held[inv]][:3]
        assert [c for _, c in sorted(got.get(inv, []))] == want, inv
