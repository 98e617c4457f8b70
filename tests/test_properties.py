"""Text and date expressions against plain Python on generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.functions.dates import parse_date
from fundlake.functions.text import WHITE_SPACE, title_case, trim_ws

LABEL_CHARS = st.sampled_from(list("abcXYZ -+_1/") + ["\t", " ", " "])


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(LABEL_CHARS, max_size=12), min_size=20, max_size=40))
def test_trim_and_title_match_python(spark, values):
    rows = _column(spark, values).select(trim_ws("s").alias("t"), title_case(trim_ws("s")).alias("u")).collect()
    for v, r in zip(values, rows):
        assert r["t"] == v.strip(WHITE_SPACE)
        assert r["u"] == v.strip(WHITE_SPACE).title()


DATES = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, st.sampled_from(["iso", "dmy", "bad"])), min_size=20, max_size=40))
def test_parse_date_matches_python(spark, items):
    texts, want = [], []
    for d, form in items:
        if form == "iso":
            texts.append(d.isoformat()); want.append(d)
        elif form == "dmy":
            texts.append(d.strftime("%d-%m-%Y")); want.append(d)
        else:
            texts.append(d.strftime("%Y/%m/%d")); want.append(None)
    got = [r[0] for r in _column(spark, texts).select(parse_date("s")).collect()]
    assert got == want
