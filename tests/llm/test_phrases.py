"""Phrase counts and scores against a plain count of everything. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlake.llm import phrases
from fundlake.llm.quotient_filter import Grams


def plain_phrases(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and candidates[p] >= f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                n = totals[lang]
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right, n))
        found += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right, n) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("size", "bits"), [(2, 13), (3, 5), (4, 16), (5, 14), (5, 25)])
def test_filters_keep_every_counter(size, bits):
    rng = np.random.default_rng(size * bits)
    ids = rng.integers(1, min(1 << bits, 40), 3000).astype(np.uint64)
    ids[::7] = (1 << bits) - 1
    grams, starts = Grams(size, bits), np.arange(len(ids) - size + 1)
    expected = Counter(tuple(ids[i : i + size].tolist()) for i in starts)
    for shard_bits in (0, 3):
        halves = [grams.write(*grams.count(*grams.pack(ids, part)), shard_bits) for part in (starts[:1000], starts[1000:])]
        merged = {}
        for shard in range(1 << shard_bits):
            parts = [grams.read(f, shard_bits) for half in halves for f in half if f["shard"] == shard]
            left, right, n = grams.count(*(np.concatenate(c) for c in zip(*parts, strict=True)))
            merged |= {tuple(g): c for g, c in zip(grams.unpack(left, right).tolist(), n.tolist(), strict=True)}
        assert merged == expected


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 3000)
    rng = np.random.default_rng(7)
    vocabulary = np.array(["New", "york", "é", "É", "of", "the", "a", "b,", "c.", "d\te", "\n", "x!", "ZZ", "own"])
    rows = [(None if i % 5 == 0 else "ab"[i % 2], " ".join(rng.choice(vocabulary, rng.integers(0, 80), p=rng.dirichlet(np.ones(14))))) for i in range(400)]
    rows += [("a", None), ("a", ""), ("a", "kuala  lumpur is new York city " * 40), ("c", "one"), *[("b", "ice cream . ice cream")] * 30]
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, phrase int").repartition(5)
    found = phrases.find_phrases(docs, least=12, top=150).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 12, 5, 150)
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_blocks_get_the_ids_of_their_words_as_arrays(spark, monkeypatch):
    """One row for a block and shard, however many of its words are frequent."""
    monkeypatch.setattr(phrases, "SHARD_ENTRIES", 300)
    entries = [[f"w{n}" for n in range(k, 1000, k)] for k in (1, 2, 3)]
    blocks = spark.createDataFrame([(k, "a", words) for k, words in enumerate(entries)], "block long, lang string, words array<string>")
    frequent = {f"w{n}": n + 1 for n in range(0, 1000, 6)}
    words = spark.createDataFrame([*[("a", w, i) for w, i in frequent.items()], ("b", "w1", 5000)], "lang string, word string, id long")
    rows = phrases._known_words(blocks, words).collect()
    assert 3 < len(rows) <= 3 * 7
    got = sorted((r.block, n, i) for r in rows for n, i in zip(r.numbers, r.known, strict=True))
    assert got == sorted((k, n, frequent[w]) for k, words in enumerate(entries) for n, w in enumerate(words, 1) if w in frequent)
