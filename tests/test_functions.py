import datetime as dt

from fundlake.functions.dates import parse_date, parse_day_or_month, parse_month
from fundlake.functions.text import title_case, trigram_set, trigram_similarity, trim_ws


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_trim_removes_tabs_and_unicode_spaces_and_keeps_null(spark):
    df = _one_col(spark, ["\t a b  ", " x", "y\t", None, "　z ", ""])
    got = [r[0] for r in df.select(trim_ws("s")).collect()]
    assert got == ["a b", "x", "y", None, "z", ""]


def test_title_case_capitalises_every_letter_run(spark):
    values = ["NetBanking", "net-banking", "net banking", "UPI", "36-45", "56 +", "1st x", None, "mALE", "a- b"]
    got = [r[0] for r in _one_col(spark, values).select(title_case("s")).collect()]
    assert got == ["Netbanking", "Net-Banking", "Net Banking", "Upi", "36-45", "56 +", "1St X", None, "Male", "A- B"]
    # The same rule as Python's str.title on these inputs.
    assert got[:7] == [v.title() for v in values[:7]]


def test_parse_date_accepts_only_real_iso_or_day_first_dates(spark):
    values = ["2024-02-29", "2024-02-31", "05-01-2024", " 2024-01-05\t", "31-13-2024", "N/A", "", "2024-1-05",
              "2024-01-05 10:00", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None,
                   None, None]


def test_parse_month_and_untrimmed_variant(spark):
    df = _one_col(spark, ["2022-01", " 2021-08", "2021-13", "2021-8", "junk"])
    got = [tuple(r) for r in df.select(parse_month("s"), parse_day_or_month("s", trim=False)).collect()]
    assert got == [
        (dt.date(2022, 1, 1), dt.date(2022, 1, 1)),
        (dt.date(2021, 8, 1), None),
        (None, None),
        (None, None),
        (None, None),
    ]


def _py_trigrams(text):
    import re

    grams = set()
    for word in re.split(r"[^0-9a-z]+", text.lower()):
        if word:
            padded = "  " + word + " "
            grams.update(padded[i : i + 3] for i in range(len(padded) - 2))
    return grams


def test_trigram_similarity_matches_a_plain_python_count(spark):
    pairs = [
        ("Large Cap Fund", "large-cap fund"),
        ("Alpha Growth Fund - Direct Plan", "alpha growth"),
        ("", ""),
        ("a", "ab"),
        ("Flexi Cap Fund", "Liquid Fund"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(trigram_similarity(trigram_set("a"), trigram_set("b"))).collect()]
    for (a, b), sim in zip(pairs, got):
        ga, gb = _py_trigrams(a), _py_trigrams(b)
        want = len(ga & gb) / len(ga | gb) if ga | gb else 0.0
        assert abs(sim - want) < 1e-12
    assert got[0] == 1.0
