"""Locally consistent parsing: cuts and names depend on content alone. All texts are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from fundlake.llm import fingerprints


def prose(seed, n):
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(400)]
    return " ".join(rng.choice(vocabulary, n)).encode()


def names(text, levels=(2, 3)):
    return fingerprints.phrase_names([text], levels)[1].tolist()


def test_equal_passages_have_equal_phrases_inside():
    passage = prose(1, 500)
    alone = names(passage, (3,))
    for before in (b"", b"x", b"  ", prose(2, 37), prose(3, 38) + b"y"):
        around = names(before + passage + prose(4, 20), (3,))
        inner = alone[6:-6]
        assert any(around[i : i + len(inner)] == inner for i in range(len(around)))


def test_phrases_are_short_and_texts_independent():
    texts = [b"", b"a", b"aaaaaaaa" * 500, prose(5, 300), b"", prose(6, 1), bytes(range(1, 128)) * 9, prose(5, 300)]
    owner, found = fingerprints.phrase_names(texts, (1, 2, 3))
    for i, text in enumerate(texts):
        assert found[owner == i].tolist() == names(text, (1, 2, 3))
    assert len(names(texts[3], (1,))) > len(texts[3]) / 12
    assert names(b"aaaa") != names(b"aaa") != names(b"a")


def test_registers_hold_the_smallest_names(monkeypatch):
    texts = [prose(7, 2000), b"", prose(8, 3)]
    whole = fingerprints.fingerprints(texts)
    for text, digits in zip(texts, whole, strict=True):
        table = [fingerprints.EMPTY] * fingerprints.REGISTERS
        for name in names(text):
            table[name % 64] = min(table[name % 64], (name >> 40) % fingerprints.EMPTY)
        assert digits == "".join(f"{x:04x}" for x in table)
    # Pieces of a long text change only the phrases at their ends.
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", 3000)
    pieces = fingerprints.fingerprints(texts)
    assert sum(whole[0][i : i + 4] == pieces[0][i : i + 4] for i in range(0, 256, 4)) > 55
    assert pieces[1:] == whole[1:]


def test_last_text_may_fill_a_chunk(monkeypatch):
    texts = [prose(11, 40), prose(12, 50)]
    want = fingerprints.fingerprints(texts)
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", len(texts[1]))
    assert fingerprints.fingerprints(texts[1:]) == want[1:]
    assert fingerprints.fingerprints([]) == []


def test_likeness_of_documents(spark):
    a, b = prose(9, 600).decode(), prose(10, 600).decode()
    half = a[: len(a) // 2] + b[: len(b) // 2]
    rows = [(a, a), (a, half), (a, b), (a, a[:1500] + "new words " + a[1500:]), (None, ""), (None, a), ("é", "è")]
    docs = spark.createDataFrame([(i, x, y, 7) for i, (x, y) in enumerate(rows)], "id int, text string, other string, FINGERPRINT int")
    found = fingerprints.add_fingerprints(fingerprints.add_fingerprints(docs), "other", "second")
    assert found.columns == ["id", "text", "other", "fingerprint", "second"]
    like = [r[0] for r in found.orderBy("id").select(fingerprints.likeness(F.col("fingerprint"), F.col("second"))).collect()]
    assert like[0] == like[4] == 1 and like[5] == like[6] == 0
    assert 0.3 < like[1] < 0.7 and like[2] < 0.1 and like[3] > 0.9
    assert fingerprints.add_fingerprints(docs.limit(0)).count() == 0
