"""Near duplicates, top-k search, page texts and the pipeline on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundlake.llm import html_text, near_duplicates, vector_search


def _changed(words, at):
    return " ".join("changed" if i in at else w for i, w in enumerate(words))


@pytest.fixture
def copies(spark):
    rng = np.random.default_rng(1)
    base = [[f"w{n}" for n in rng.integers(0, 10**6, 200)] for _ in range(30)]
    rows = [(i, " ".join(b)) for i, b in enumerate(base)]
    rows += [(100, " ".join(base[0])), (101, _changed(base[1], {50})), (102, _changed(base[1], {50, 150})), (103, _changed(base[2], set(range(0, 200, 9))))]
    rows += [(200, None), (201, None), (202, ""), (203, "a b"), (204, "a b"), (204, "a b"), (None, "a b")]
    # A group of copies with a change each, which only their original connects.
    rows += [(1000 + i, _changed(base[3], {i, (i * 7 + 90) % 200})) for i in range(80)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_classes_of_near_duplicates(copies):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(copies).collect()}
    assert (got[100], got[101], got[102], got[103]) == (0, 1, 1, 103)
    assert {got[1000 + i] for i in range(80)} == {3}
    assert (got[200], got[201], got[202], got[203], got[204], got[None]) == (200, 201, 202, 203, 203, 203)


def test_one_of_each_stays(copies):
    kept = sorted(r.doc_id for r in near_duplicates.keep_one_of_each(copies).collect())
    assert kept == [*range(30), 103, 200, 201, 202, 203]
    assert near_duplicates.keep_one_of_each(copies.limit(0)).count() == 0


def test_signatures_estimate_probability_jaccard():
    ids = np.arange(1, 301, dtype=np.uint64)
    a, b = near_duplicates.prob_min_hash(np.concatenate([ids[:200], ids[100:]]), np.ones(400), np.repeat([0, 1], 200), 2, 4000)
    assert abs((a == b).mean() - 1 / 3) < 0.03


def test_copies_that_repeat_a_line_are_found(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(10):
        text, line = (" ".join(f"w{n}" for n in rng.integers(0, 10**6, size)) for size in (300, 10))
        rows += [(i, f"{text}\n{line}"), (100 + i, text + f"\n{line}" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(got[100 + i] == i for i in range(10))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", vector_search.quantize(F.col("embedding")).alias("vector"))
    got = sorted(map(tuple, vector_search.top_k_inner_product(df.where("vec_id % 20 = 0"), df).collect()))
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert got == expected


def test_scores_beyond_doubles_are_exact(spark):
    big = 134217729
    df = spark.createDataFrame([(1, [big, 0]), (2, [big, 1]), (3, [-big, 5])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, vector_search.top_k_inner_product(df.where("vec_id = 1"), df).collect()))
    assert got == [(1, 1, 2, big**2), (1, 2, 3, -(big**2))]


def test_page_text(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home {i}</a></nav><div class="cookie notice">We use cookies</div>'
        "<article><h1>Title {i}</h1><p>Fish &amp;\n chips<b> {i}</b>.<br>Next<p>Last</p></article><div id=comments><p>First! {i}</p></div><footer>F {i}</footer></body></html>"
    )
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i))) for i in range(5)] + [(9, None, None), (10, "", "plain <b>te</b>xt")]
    out = {r.page_id: r.main_text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Title {i} Fish & chips {i}. Next Last" for i in range(5))
    assert (out[9], out[10]) == ("", "plain text")


def test_pipeline_keeps_document_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, f"{data_dir}/odd")
        assert out.columns == docs.columns, at
        docs = out.checkpoint()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/odd")
    assert tokens.count() == docs.count() > 0
