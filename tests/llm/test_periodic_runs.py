"""Periodic runs against their definition. All texts are made up for the tests."""

import hashlib
import time

import numpy as np
import pytest

from fundlake.llm import periodic_runs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs_by_definition(words, least=2):
    """Every run, from comparing all words with those each distance ahead."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= least * period and not any(
                    (s <= start and i + period <= s + n and period % p == 0) for (s, n), p in found.items()
                ):
                    found[start, i + period - start] = period
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_match_their_definition(letters):
    rng = np.random.default_rng(letters)
    for _ in range(300):
        words = [str(x) for x in rng.integers(0, letters, rng.integers(0, 40))]
        assert periodic_runs.find_runs(words) == runs_by_definition(words)


def test_long_runs_are_found_in_ordinary_text():
    rng = np.random.default_rng(5)
    for _ in range(150):
        words = []
        for _ in range(rng.integers(1, 5)):
            words += [f"w{x}" for x in rng.integers(0, 30, rng.integers(0, 60))]
            unit = [f"w{x}" for x in rng.integers(0, 3, rng.integers(1, 14))]
            words += (unit * 12)[: rng.integers(0, 12 * len(unit))]
        expected = [r for r in runs_by_definition(words, 3) if r[1] >= 24]
        assert periodic_runs.long_runs(words) == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert periodic_runs.collapse(words, expected) == [w for i, w in enumerate(words) if i not in dropped]


def test_time_grows_with_the_length_of_a_periodic_text():
    def seconds(n):
        words = [f"w{i % 700}" for i in range(n)]
        start = time.perf_counter()
        assert periodic_runs.long_runs(words) == [(0, n, 700)]
        return time.perf_counter() - start

    seconds(5000)
    assert seconds(80000) < 8 * seconds(20000)


def test_runs_of_documents(spark):
    twice = "x " + "a b c d " * 8 + "y " + "e " * 24
    texts = [None, "", " \n", "a b c", twice, twice, "  " * 30]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, PERIODIC string")
    found = periodic_runs.find_periodic_runs(docs)
    assert found.columns == ["doc_id", "periodic"]
    rows = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    for i in (0, 1, 2):
        assert rows[i][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[3].collapsed_sha256 == digest("a b c")
    expected = (2, 34, 24, 1, 24000, digest("1,32,4\n34,24,1\n"), digest("x a b c d y e"))
    assert rows[4][1:] == rows[5][1:] == expected
    assert rows[6][1:5] == (1, 0, 30, 1)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0
