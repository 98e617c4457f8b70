"""Language-model scoring by cross-entropy difference.

Two word-bigram models, one of a target corpus and one of the background, share
a vocabulary and their smoothing. A document's score is its mean loss per word
under the background model minus that under the target model: the higher, the
more it reads like the target.

Counts cover both corpora in full and are exact, so the models grow with the
corpora. Only words and bigrams that neither corpus has ``MIN_COUNT`` times are
left out: they tell of one text, not of a corpus. Such words are one unknown
word, and after or before it the unigrams decide.

Words and bigrams are known by 64-bit hashes. Texts are dealt into blocks of
about ``BLOCK_CHARS`` characters. A block sends the counts of its distinct
n-grams, in order, to the shards of the hash range; a shard adds up what all
blocks sent and answers each with the sums in the order of its n-grams. So
neither the n-grams nor the texts are exchanged a second time for scoring.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import unused_name, whole_text
from fundlake.llm.quotient_filter import from_planes, to_planes

MIN_COUNT = 2
PRIOR_WORDS = 100.0
BLOCK_CHARS = 8_000_000
# Characters of all texts for each shard of the hash range.
SHARD_CHARS = 16_000_000

# The key beside the hashes of words that stands for the start of a text.
START = 1

COUNTS = "shard int, block long, size int, keys binary, t binary, b binary"
FACTS = "known long, all_t long, all_b long, known_t long, known_b long"


def _ngrams(texts: list[str]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """(words of each text, distinct words and where each word is among them, the same of bigrams).

    The first of the words' places is that of the start of a text.
    """
    split = [t.lower().split() for t in texts]
    lengths = np.array([len(w) for w in split], np.int64)
    word = pd.util.hash_array(np.array(list(chain.from_iterable(split)), dtype=object)) if lengths.any() else np.empty(0, np.uint64)
    before = np.roll(word, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = START
    pair = pd.util.hash_array(pd.util.hash_array(before) + word)
    return lengths, np.unique(np.append(np.uint64(START), word), return_inverse=True), np.unique(pair, return_inverse=True)


def _counts(block: int, first_shard: int, keys: np.ndarray, t: np.ndarray, b: np.ndarray, shard_bits: int) -> list[dict]:
    """The counts of sorted keys by shard, numbered from ``first_shard``; of each key only the distance from the one before is written."""
    starts = [shard << (64 - shard_bits) for shard in range(1 << shard_bits)]
    edges = [*np.searchsorted(keys, np.array(starts, np.uint64)).tolist(), len(keys)]
    rows = []
    for shard, (first, after) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if first < after:
            steps = np.diff(keys[first:after], prepend=np.uint64(starts[shard]))
            sums = {"t": _planes(t[first:after]), "b": _planes(b[first:after])}
            rows.append({"shard": first_shard + shard, "block": block, "size": after - first, "keys": _planes(steps), **sums})
    return rows


def _planes(values: np.ndarray) -> bytes:
    return to_planes(values, int(values.max()).bit_length())


def _sums(group: pa.Table, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys of a shard, where the keys of all blocks are among them, their counts in both corpora)."""
    sizes, shard = group.column("size").to_pylist(), group.column("shard")[0].as_py() % (1 << shard_bits)
    keys = np.concatenate([np.cumsum(from_planes(k.as_py(), n)) for k, n in zip(group.column("keys"), sizes, strict=True)]) + np.uint64(shard << (64 - shard_bits))
    distinct, at = np.unique(keys, return_inverse=True)
    parts = [np.concatenate([from_planes(x.as_py(), n) for x, n in zip(group.column(c), sizes, strict=True)]) for c in "tb"]
    return distinct, at, *[np.bincount(at, n, len(distinct)).astype(np.int64) for n in parts]


def _rows(docs: DataFrame, target: DataFrame | Column, background: DataFrame | None) -> list[tuple[DataFrame, Column, Column, bool]]:
    """Rows with whether they belong to the target and to the background, and whether they are to be scored."""
    yes, no = F.lit(True), F.lit(False)
    if isinstance(target, Column):
        within = F.coalesce(target, no)
        return [(docs, within, yes, True)] if background is None else [(docs, no, no, True), (background, within, yes, False)]
    own = [(docs, no, F.lit(background is None), True), (target, yes, no, False)]
    return own if background is None else [*own, (background, no, yes, False)]


def score_by_difference(
    docs: DataFrame, target: DataFrame | Column, background: DataFrame | None = None, text: str = "text", key: str | None = None
) -> DataFrame:
    """``docs`` without the text, with ``lm``: n_words, target_loss, background_loss and score.

    ``target`` and ``background`` (``docs`` if None) have the text column too. A
    target that is part of the background is better given as a condition on its
    rows, or, if it is part of ``docs``, by its values of the column ``key``:
    ``target`` then needs no texts, and every text is exchanged once.
    Losses are means per word in nats, score is background minus target loss.
    A null or blank text has no words, and null losses and score. With an empty
    target all its words are equally likely. A column already called ``lm`` is
    replaced.
    """
    if key is not None:
        target = target.select(key).distinct().withColumn(text, F.lit(""))
    kept = [c for c in docs.columns if c != text and c.lower() != "lm"]
    body, block, in_t, in_b, own = (unused_name(docs, n) for n in ("body_", "block_", "target_", "background_", "scored_"))
    rows = _rows(docs, target, background)
    chars = sum(df.agg(F.sum(F.length(text))).first()[0] or 0 for df, *_ in rows)
    blocks, shard_bits = chars // BLOCK_CHARS + 1, (chars // SHARD_CHARS).bit_length()

    dealt = None
    for df, t, b, scored in rows:
        # Copies of a text differ in their other columns and so spread over the blocks; maps have no hash.
        by = [key] if key else [c for c, of in df.dtypes if "map<" not in of]
        place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in by]), F.lit(blocks))
        columns = [F.col(f"`{c}`") for c in (kept if scored else [key] if key else [])]
        part = df.select(*columns, whole_text(F.col(text)).alias(body), t.alias(in_t), b.alias(in_b), F.lit(scored).alias(own), place.alias(block))
        dealt = part if dealt is None else dealt.unionByName(part, allowMissingColumns=True)
    kind = "struct<n_words:bigint,target_loss:double,background_loss:double,score:double>"
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast(kind).alias("lm")).schema

    def count(group: pa.Table) -> pa.Table:
        number = group.column(block)[0].as_py()
        within = [group.column(c).to_numpy() for c in (in_t, in_b)]
        if key:
            named = group.filter(pc.invert(group.column(own))).column(key).combine_chunks()
            within[0] = pc.is_in(group.column(key), value_set=named, skip_nulls=True).to_numpy()
        lengths, (words, at_word), (pairs, at_pair) = _ngrams(group.column(body).to_pylist())
        weights = [np.repeat(w, lengths) for w in within]
        starts = [np.count_nonzero(w & (lengths > 0)) for w in within]
        of_words = [np.bincount(at_word, np.append(s, w), len(words)).astype(np.int64) for s, w in zip(starts, weights, strict=True)]
        of_pairs = [np.bincount(at_pair, w, len(pairs)).astype(np.int64) for w in weights]
        rows = _counts(number, 0, words, *of_words, shard_bits) + _counts(number, 1 << shard_bits, pairs, *of_pairs, shard_bits)
        return pa.Table.from_pylist(rows, schema=counts_schema)

    def tally(group: pa.Table) -> pa.Table:
        """What the models need to know of all words of a shard."""
        if group.column("shard")[0].as_py() >= 1 << shard_bits:
            return facts_schema.empty_table()
        keys, _, *counts = _sums(group, shard_bits)
        t, b = (c[keys != START] for c in counts)
        known = np.maximum(t, b) >= MIN_COUNT
        values = [np.count_nonzero(known), t.sum(), b.sum(), t[known].sum(), b[known].sum()]
        return pa.table([pa.array([int(v)], pa.int64()) for v in values], schema=facts_schema)

    def answer(group: pa.Table) -> pa.Table:
        """The sums for every block in the order of its keys; 0 in both corpora for what is too rare."""
        _, at, t, b = _sums(group, shard_bits)
        rare = np.maximum(t, b) < MIN_COUNT
        t[rare] = b[rare] = 0
        edges = np.cumsum(group.column("size").to_numpy())[:-1]
        sums = [pa.array([_planes(c[part]) for part in np.split(at, edges)], pa.binary()) for c in (t, b)]
        return pa.table([*group.select(["shard", "block", "size"]).columns, *sums], names=["shard", "block", "size", "t", "b"])

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, (words, at_word), (_, at_pair) = _ngrams(group.column(body).to_pylist())
        answers = answers.sort_by("shard")
        sizes, facts = answers.column("size").to_pylist(), answers.column("facts")[0].as_py()
        counts = [np.concatenate([from_planes(x.as_py(), n) for x, n in zip(answers.column(c), sizes, strict=True)]).astype(np.float64) for c in "tb"]
        known = np.maximum(*counts)[at_word[1:]] > 0
        at_before = np.roll(at_word[1:], 1)
        at_before[(np.cumsum(lengths) - lengths)[lengths > 0]] = at_word[0]
        of_text, losses = np.repeat(np.arange(len(lengths)), lengths), []
        for c, n in zip("tb", counts, strict=True):
            total, unknown = facts[f"all_{c}"], facts[f"all_{c}"] - facts[f"known_{c}"]
            share = (np.where(known, n[at_word[1:]], unknown) + 0.5) / (total + 0.5 * (facts["known"] + 1))
            loss = np.log(n[at_before] + PRIOR_WORDS) - np.log(n[len(words) + at_pair] + PRIOR_WORDS * share)
            losses.append(np.bincount(of_text, loss, len(lengths)) / np.maximum(lengths, 1))
        blank = lengths == 0
        columns = [pa.array(lengths), *[pa.array(x, mask=blank) for x in (*losses, losses[1] - losses[0])]]
        lm = pa.StructArray.from_arrays(columns, names=["n_words", "target_loss", "background_loss", "score"])
        return group.append_column("lm", lm).filter(group.column(own)).select([*kept, "lm"])

    whole, binary = pa.int32(), pa.binary()
    counts_schema = pa.schema(list(zip([c.split()[0] for c in COUNTS.split(", ")], [whole, pa.int64(), whole, binary, binary, binary], strict=True)))
    facts_schema = pa.schema([(c.split()[0], pa.int64()) for c in FACTS.split(", ")])
    # Counting and scoring group the same columns, and both readers of the counts too: each is exchanged once.
    shards = dealt.groupBy(block).applyInArrow(count, COUNTS).groupBy("shard")
    facts = shards.applyInArrow(tally, FACTS).agg(F.struct(*[F.sum(c).alias(c) for c in facts_schema.names]).alias("facts"))
    answers = shards.applyInArrow(answer, "shard int, block long, size int, t binary, b binary").withColumn("facts", facts.scalar())
    return dealt.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(score, schema)
