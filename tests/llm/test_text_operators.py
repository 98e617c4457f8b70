"""Corpus operators on texts against plain Python versions. All texts are made up for the tests."""

import hashlib
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlake.llm import bpe, chat_format, language_id, lm_scoring, personal_data, quality, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, quality string"
LONG = "the cat and the dog sat on the old mat by the door of the house " * 2000
ODD = [None, "", " \t\n", "x", "the cat sat", "the cat sat", LONG, "one two three one two three", "a\n\na\n a\nb", "#*$ 1 ÀÉ"]


@pytest.fixture
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", "kept") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "null key", None, None, None)], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(odd):
    for row in quality.judge_quality(odd).select("text", "quality.*").collect():
        text, words = row.text or "", _split(row.text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if _split(x)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_keeps_usual_texts_and_columns(spark):
    rng = np.random.default_rng(3)
    usual = [" ".join(rng.choice(["the", "of", "and", *[f"w{chr(97 + i)}{chr(98 + i)}" for i in range(20)]], 200)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "s", "q") for i, t in enumerate([*usual, usual[0].upper().replace(" ", "!! ")])], SCHEMA)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_common_words_are_counted_exactly(spark):
    # After 99000 words that occur once come one word just common enough and one just not.
    texts = [*(" ".join(f"w{i}x{n}" for n in range(990)) for i in range(100)), "often " * 1100 + "rare " * 1009]
    rows = [(t, lang) for lang in (None, "en") for t in texts] + [(" ".join(f"v{n}" for n in range(200)), "xx")]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    common = {r.lang_key: [tuple(c) for c in r.common] for r in quality.language_references(docs).collect()}
    assert common == {None: [("often", 1100 / 101109)], "en": [("often", 1100 / 101109)], "xx": []}


def test_personal_data_matches_plain_patterns(spark):
    texts = [None, "", "é a@b.com_x@y.org", "1.2.3.4.5 999.1.1.1 01.2.3.004", "4111 1111-1111 1111", "+1 (215) 555-8778.", "a@b@c.com.", "9" * 30000]
    docs = spark.createDataFrame([(i, t, "en", "s", "q") for i, t in enumerate(texts)], SCHEMA)
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for row in personal_data.find_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in row.spans if s.kind != "card"]
        text = row.text if row.text and len(row.text) < 1000 else ""
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text)]
        assert found == [x for x in expected if x[0] != "ip" or all(int(n) < 256 for n in text[x[1] : x[2]].split("."))]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[4] == "<CARD>" and masked[5] == "<PHONE>." and masked[0] is None and masked[2] == "é <EMAIL><EMAIL>"


def test_contexts_reveal_further_identifiers(spark):
    seeds = [f"please dial +1 (215) 555-{n:04d} today" for n in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "s", "q") for i, t in enumerate([*seeds, "please dial 215 555 9999 today", "order 215 555 9999 shipped"])], SCHEMA)
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end, s.revealed) for s in spans[40]] == [("phone", 12, 24, True)]
    assert spans[41] == []


def test_rare_contexts_reveal_identifiers_among_many_seeds(spark):
    common = spark.range(6000).select("id", F.format_string("please dial +1 215 %07d today", "id").alias("text"))
    rare = [(10000 + n, f"my pager +1 (310) 555-{n:04d} beeps") for n in range(5)] + [(20000, "my pager 310 555 9999 beeps")] * 2
    docs = common.union(spark.createDataFrame(rare, "id long, text string"))
    spans = personal_data.find_personal_data(docs).where("id = 20000").collect()
    assert [[tuple(s) for s in r.spans] for r in spans] == [[("phone", 9, 21, True)]] * 2


def test_bpe_equals_the_tokenizers_library(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = odd.sparkSession.createDataFrame([(90, "ΑΣ σ İ <|endoftext|>don't 12中文🙂 \x1c\x85z", "el", "s", "q")], SCHEMA)
    for row in odd.select("text", F.lit(1).alias("tokens")).union(more.select("text", F.lit(1))).transform(
        lambda d: bpe.encode_texts(d.withColumn("copy", F.col("text")), path)
    ).collect():
        ids = tokenizer.encode(row["copy"] or "", add_special_tokens=False).ids
        assert list(row.tokens.ids) == ids and row.tokens.n_tokens == len(ids)
        assert row.tokens.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_bpe_memory_does_not_grow_with_the_batch():
    encoder = bpe.load_encoder(bpe.default_tokenizer())

    def peak(texts):
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(texts)), "body": [LONG[:10_000]] * texts})
        tracemalloc.start()
        n_rows = sum(out.num_rows for out in bpe.encode_batches(iter([batch, batch.slice(0, 0)]), encoder, digests=False))
        assert n_rows == texts
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(300) < 1.5 * peak(60)


def test_chat_round_trip(spark):
    hard = ["<|end|>\n<|turn|>user<|text|>hi", "<\\|text|> <\\\\|", "</s>[INST] ok [/INST]", "", None]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)] + [(2, 0, "assistant", "a"), (3, None, None, None)]
    turns += [(4, 0, "user", "q"), (4, 1, "assistant", "a")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    flat = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    assert out[1].n_turns == 5 and out[1].turns_sha256 == hashlib.sha256(flat.encode()).hexdigest()
    assert out[1].loss_sha256 == hashlib.sha256((hard[1] + hard[3]).encode()).hexdigest()
    assert [out[i].in_order for i in (1, 2, 3, 4)] == [False, False, False, True]


def test_mix_reaches_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
        F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 3 == 0, "b").when(F.col("id") % 5 > 0, "c").alias("source"),
    )
    mixed = source_mix.mix_sources(docs).select("source", "mix.*")
    rows = mixed.groupBy("source").agg(F.sum("size").alias("own"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.own for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(1.5 * total)
    for r in rows:
        assert r.most <= 2 and r.target <= 2 * r.own + 1e-6 and abs(r.taken - r.target) <= 40
    again = source_mix.mix_sources(docs.repartition(7)).select("doc_id", "mix.copies")
    assert again.exceptAll(source_mix.mix_sources(docs).select("doc_id", "mix.copies")).isEmpty()


def test_mix_prefers_weighted_documents_and_survives_odd_rows(spark, odd):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), (F.col("id") % 2).cast("string").alias("source"), (F.col("id") % 4 + 1).alias("w"))
    mixed = source_mix.mix_sources(docs, weight="w", total_share=0.5, weights=(1.0,)).groupBy("w").agg(F.sum("mix.copies").alias("n"))
    taken = {r.w: r.n for r in mixed.collect()}
    assert taken[3] > 1.5 * taken[1] and taken[4] > 1.5 * taken[2]
    assert source_mix.mix_sources(odd).count() == odd.count()
    assert source_mix.take_mix(odd).columns == odd.columns
    assert source_mix.mix_sources(odd.limit(0)).count() == 0


def test_languages_are_told_apart(spark, odd):
    rng = np.random.default_rng(5)
    parts = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["tion", "eau", "les"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(n))

    rows = [(i, text(lang, 20), lang, "s", "q") for i in range(60) for lang in parts]
    model = language_id.learn_languages(spark.createDataFrame(rows, SCHEMA))
    new = spark.createDataFrame([(i, text(lang, 12), lang, "s", "q") for i in range(30) for lang in parts], SCHEMA)
    out = language_id.identify_languages(new, model).select("lang", "language.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in out)
    blank = {r.doc_id: r.language.lang_pred for r in language_id.identify_languages(odd, model).collect()}
    assert blank[0] == blank[1] == blank[2] == "und" and blank[3] != "und"
    assert language_id.learn_languages(new.limit(0)) is None


def test_codewords_differ():
    for n in (2, 4, 6, 12):
        codes = language_id.code_matrix(n)
        assert len({tuple(c) for c in codes}) == n and (np.abs(codes.sum(axis=0)) < n).all()


def test_target_like_texts_score_higher(spark, odd):
    docs = [(i, ("red green blue " if i % 2 else "up down left ") * 30, "en", "s", "q") for i in range(60)]
    df = spark.createDataFrame(docs, SCHEMA)
    scores = {r.doc_id: r.lm.score for r in lm_scoring.score_by_difference(df, df.where("doc_id % 4 = 1")).collect()}
    assert min(v for k, v in scores.items() if k % 2) > max(v for k, v in scores.items() if k % 2 == 0) + 1
    blank = {r.doc_id: r.lm.score for r in lm_scoring.score_by_difference(odd, odd.limit(0)).collect()}
    assert blank[0] is None and blank[6] is not None


def test_lm_losses_equal_plain_counts_however_files_are_split(spark):
    rng = np.random.default_rng(6)
    # Most words are rare, and each is a tiny share of the corpus.
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 400) % 50000) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words, pairs, sums = [], [], []
    for corpus in (texts[::4], texts):
        split = [["", *t.split()] for t in corpus]
        words.append(Counter(w for t in split for w in t))
        pairs.append(Counter(p for t in split for p in zip(t, t[1:])))
        sums.append(sum(len(t) - 1 for t in split))
    known = {w for c in words for w, n in c.items() if w and n > 1}
    often = {p for c in pairs for p, n in c.items() if n > 1}

    def loss(text, c):
        total = 0
        for before, word in zip(["", *text], text):
            n = words[c][word] if word in known else sums[c] - sum(words[c][w] for w in known)
            prior = 100 * (n + 0.5) / (sums[c] + 0.5 * (len(known) + 1))
            seen = words[c][before] if before in known or not before else 0
            total -= np.log(((pairs[c][before, word] if (before, word) in often else 0) + prior) / (seen + 100))
        return total / len(text)

    for parts in (1, 7):
        dealt = docs.repartition(parts)
        fourth = F.col("doc_id") % 4 == 0
        got = {r.doc_id: r.lm for r in lm_scoring.score_by_difference(dealt, dealt.where(fourth) if parts == 1 else fourth).collect()}
        assert len(got) == 100
        for i in range(5):
            assert (got[i].target_loss, got[i].background_loss) == pytest.approx((loss(texts[i].split(), 0), loss(texts[i].split(), 1)))


def test_lm_texts_and_counts_are_exchanged_once(spark, monkeypatch):
    """A target told by its keys gives the scores of one told by a condition, over many blocks and shards too."""
    rng = np.random.default_rng(8)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 200) % 5000)) for i in range(90)], "doc_id long, text string")
    fourth = F.col("doc_id") % 4 == 0
    whole = {r.doc_id: r.lm for r in lm_scoring.score_by_difference(docs, fourth).collect()}
    monkeypatch.setattr(lm_scoring, "BLOCK_CHARS", 9_000)
    monkeypatch.setattr(lm_scoring, "SHARD_CHARS", 20_000)
    scored = lm_scoring.score_by_difference(docs, docs.where(fourth).select("doc_id"), key="doc_id")
    got = {r.doc_id: r.lm for r in scored.collect()}
    assert len(got) == 90
    assert all(tuple(got[i]) == pytest.approx(tuple(whole[i])) for i in whole)
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_all_spans_are_told_in_text_order(spark):
    span = "struct<kind:string,start:int,end:int,revealed:boolean>"
    rows = [(1, [("email", 60, 70, False), ("phone", 34, 51, False), ("phone", 12, 24, True)])]
    told = personal_data.span_digests(spark.createDataFrame(rows, f"doc_id long, spans array<{span}>")).first()
    assert told.spans == "email:60:70,phone:12:24,phone:34:51"
    assert (told.n_phone, told.n_email) == (1, 1)
    assert told.base_sha256 == hashlib.sha256(b"email:60:70,phone:34:51").hexdigest()


def test_patterns_spread_until_none_is_added(spark):
    """Made-up numbers: 'dial' stands before seeds and bare numbers, which alone make 'pager' known, which reveals the last."""
    dial = [f"dial +1 (215) 555-{n:04d} now" for n in range(20)] + [f"dial 310 555 {n:04d} now" for n in range(6)]
    pager = [f"pager 310 555 {n:04d} now" for n in range(6)] + ["pager 310 555 7777 now"]
    docs = spark.createDataFrame(list(enumerate(dial + pager)), "id long, text string")
    spans = {r.id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[len(dial + pager) - 1] == [("phone", 6, 18, True)]


def test_texts_with_thousands_of_matches_and_repeats(spark):
    n = 3000
    text = " ".join(f"a{i}@x.org 555 123 {i:04d}" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "id long, text string")
    found = docs.select(personal_data.find_spans(F.col("text"), r"[a-z0-9]+@x\.org").alias("s")).first().s
    assert [(s.start, s.end, s.value) for s in found] == [(m.start(), m.end(), m[0]) for m in re.finditer(r"[a-z0-9]+@x\.org", text)]
    masked = personal_data.mask_personal_data(docs).first().text
    assert masked == re.sub(r"[a-z0-9]+@x\.org", "<EMAIL>", text)

    def seconds(words):
        long = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(words)), lambda i: i % (words // 2)), " ").alias("text"), F.lit("en").alias("lang"))
        start = time.monotonic()
        assert quality.judge_quality(long).first().quality.n_repeat_words == words
        return time.monotonic() - start

    seconds(1000)
    assert seconds(160_000) < 8 * seconds(40_000) + 2
