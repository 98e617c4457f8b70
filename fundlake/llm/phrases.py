"""Phrases whose words occur together far more often than apart.

Exact counts of all phrases would outgrow the corpus, so they are built up by
length: a phrase can only be frequent if its parts are.

1. Each task turns its texts into blocks of word numbers with the block's own
   dictionary. Dictionaries, not words, are exchanged to count words and to give
   every frequent word of a language an id. Blocks get the ids of their words as
   arrays, one for each shard of the dictionaries.
2. For each length, every task counts the phrases of its blocks in counting
   quotient filters (see :mod:`quotient_filter`), one per shard; the filters of a
   shard are merged and its frequent phrases kept. A bit table of fixed size tells
   the next length which phrases were frequent; a false hit only costs a counter.
3. Each frequent phrase is scored by its weakest cut into two parts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundlake.llm.bit_table import BITS, bit_table, in_table
from fundlake.llm.common import stored, whole_text
from fundlake.llm.quotient_filter import Grams, from_planes, to_planes

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000

# A phrase never crosses these; words are what blanks and tabs leave between them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[.,;:!?\x0a-\x0d]|[^\x20\x09.,;:!?\x0a-\x0d]+")

# Characters of a block, all in one language, and of all texts that a task holds for its next blocks.
BLOCK_CHARS = 8_000_000
HELD_CHARS = 32_000_000
SHARD_WORDS = 2_000_000
# Dictionary entries of all blocks for each shard of the dictionaries.
SHARD_ENTRIES = 500_000

BLOCK = "block long, lang string, words array<string>, counts array<long>, size int, ids binary"
COUNTERS = "lang string, shard int, size int, quotient_bits int, quotients binary, left_rest binary, right binary, counts binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language as numbers of the block's words, 0 where a piece ends."""
    names = (TaskContext.get().partitionId() << 32 | n for n in count())

    def block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = defaultdict(count(1).__next__, {bytes([c]): 0 for c in PIECE_ENDS})
        tokens = TOKEN.findall(b"\n".join(texts))
        ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        words = [w.decode() for w, n in numbers.items() if n]
        counts = np.bincount(ids, minlength=len(words) + 1)[1:]
        row = [next(names), lang, words, counts.tolist(), len(ids), to_planes(ids, len(words).bit_length())]
        types = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=["block", "lang", "words", "counts", "size", "ids"])

    held, chars = defaultdict(list), Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            # Bytes are lower-cased from A to Z only.
            held[lang].append(text.as_py().encode().lower())
            chars[lang] += len(held[lang][-1])
            if chars[lang] > BLOCK_CHARS:
                yield block(lang, held.pop(lang))
                del chars[lang]
            elif chars.total() > HELD_CHARS:
                yield from (block(*texts) for texts in held.items())
                held.clear()
                chars.clear()
    yield from (block(*texts) for texts in held.items())


def _frequent_words(parts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """(lang, word, f, id) of the frequent words, and the number of bits of an id; id 0 is free."""
    frequent = parts.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    placed = stored(frequent.withColumn("at", F.monotonically_increasing_id()), "phrase-words")
    # The number of a task and that of a row within it, packed more tightly.
    task, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    tasks, rows = placed.agg(F.max(task), F.max(row)).first()
    width = (rows or 0) + 1
    return placed.withColumn("id", task * width + row + 1).drop("at"), (((tasks or 0) + 1) * width).bit_length()


def _known_words(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """(block, numbers, known): numbers of frequent words in a block's dictionary and their ids, in parts."""
    shards = (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // SHARD_ENTRIES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The dictionaries cut into shards."""
        for batch in batches:
            for lang, block, entries in zip(*batch.columns, strict=True):
                shard = np.array([crc32(w.encode()) % shards for w in entries.values.to_pylist()], np.int64)
                order = np.argsort(shard, kind="stable")
                present, firsts = np.unique(shard[order], return_index=True)
                edges, n = pa.array(np.append(firsts, len(order)), pa.int32()), len(present)
                lists = [pa.ListArray.from_arrays(edges, v) for v in (pa.array(order + 1), entries.values.take(pa.array(order)))]
                keys = [pa.array([lang.as_py()] * n, pa.string()), pa.array(present), pa.array([block.as_py()] * n, pa.int64())]
                yield pa.RecordBatch.from_arrays([*keys, *lists], names=["lang", "shard", "block", "numbers", "words"])

    def look_up(dictionaries: pa.Table, frequent: pa.Table) -> pa.Table:
        numbers, entries = (dictionaries.column(c).combine_chunks() for c in ("numbers", "words"))
        at = pc.index_in(entries.flatten(), value_set=frequent.column("word").combine_chunks())
        found = at.is_valid().to_numpy(zero_copy_only=False)
        # Where each block's entries end among those found.
        ends = np.append(0, np.cumsum(found))[np.append(0, np.cumsum(entries.value_lengths().to_numpy()))]
        values = numbers.flatten().to_numpy()[found], frequent.column("id").to_numpy()[at.drop_null().to_numpy()]
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in values]
        return pa.table([dictionaries.column("block"), *lists], names=["block", "numbers", "known"])

    dealt = blocks.select("lang", "block", "words").mapInArrow(deal, "lang string, shard long, block long, numbers array<long>, words array<string>")
    frequent = words.select("lang", F.pmod(F.crc32("word"), F.lit(shards)).alias("shard"), "word", "id")
    return dealt.groupBy("lang", "shard").cogroup(frequent.groupBy("lang", "shard")).applyInArrow(look_up, "block long, numbers array<long>, known array<long>")


def _with_ids(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, size, ids): the blocks with the ids of frequent words and 0 for all else."""
    known = _known_words(blocks, words).groupBy("block").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("numbers", "known")])

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, distinct, size, ids, numbers, known in zip(*batch.columns, strict=True):
                new = np.zeros(distinct.as_py() + 1, np.int64)
                new[numbers.values.to_numpy()] = known.values.to_numpy()
                ids = new[from_planes(ids.as_py(), size.as_py()).astype(np.int64)]
                ids = ids[(ids != 0) | (np.append(0, ids[:-1]) != 0)]
                data = to_planes(ids, int(ids.max(initial=0)).bit_length())
                yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "size": pa.array([len(ids)], pa.int32()), "ids": [data]})

    joined = blocks.join(known, "block").select("lang", F.size("words").alias("distinct"), "size", "ids", "numbers", "known")
    return stored(joined.mapInArrow(renumber, "lang string, size int, ids binary"), "phrase-ids")


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Where the bit table notes these n-grams."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) ^ right) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def _frequent_phrases(ids: DataFrame, size: int, bits: int, shard_bits: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """(gram, f, slot) of the frequent phrases of ``size`` words; ``shorter`` are those of one word less."""
    grams, parts = Grams(size, bits), Grams(size - 1, bits)
    table = None if shorter is None else bit_table(shorter.select("slot"))

    def counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, n, data in zip(*batch.columns, strict=True):
                words = from_planes(data.as_py(), n.as_py())
                known = np.append(words != 0, False)
                if table is not None:
                    for _ in range(size - 2):
                        known = known & np.append(known[1:], False)
                    # Now: where size - 1 known words start; of these keep the frequent phrases.
                    starts = np.flatnonzero(known & np.append(words != 0, False))
                    starts = starts[starts + size - 1 <= len(words)]
                    known = np.zeros(len(words) + 1, bool)
                    known[starts] = in_table(table, _slots(*parts.pack(words, starts)))
                starts = np.flatnonzero(known[:-1] & known[1:])
                filters = grams.write(*grams.count(*grams.pack(words, starts)), shard_bits)
                if filters:
                    yield pa.RecordBatch.from_pylist([{"lang": lang.as_py(), **f} for f in filters], schema=counter_schema)

    def merge(group: pa.Table) -> pa.Table:
        filters = [grams.read(f, shard_bits) for f in group.to_pylist()]
        left, right, n = grams.count(*(np.concatenate(c) for c in zip(*filters, strict=True)))
        left, right, n = (c[n >= least] for c in (left, right, n))
        words = pa.FixedSizeListArray.from_arrays(pa.array(grams.unpack(left, right).reshape(-1)), size)
        return pa.table({"gram": words.cast(pa.list_(pa.int64())), "f": pa.array(n), "slot": pa.array(_slots(left, right))})

    whole, binary = pa.int32(), pa.binary()
    names = [c.split()[0] for c in COUNTERS.split(", ")]
    counter_schema = pa.schema(list(zip(names, [pa.string(), whole, whole, whole, binary, binary, binary, binary], strict=True)))
    merged = ids.mapInArrow(counters, COUNTERS).groupBy("lang", "shard").applyInArrow(merge, "gram array<long>, f long, slot long")
    return stored(merged, f"phrases-{size}")


def find_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words within one piece of text and occurs at
    least ``least`` times (``a``). Its score is floor(1000 * a * n / (l * r)) at the
    cut where that is lowest, the first of equal ones: ``l`` and ``r`` are the counts
    of both parts, ``n`` that of all words of the language. Phrases that occur only
    inside one longer phrase are left out. Ties in score go to the higher ``a``,
    then to the phrase first in byte order. A null language counts as ``und``,
    null texts have no words, repeated rows count each time, and an empty table
    gives no phrases.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), whole_text(F.col(text)).alias("text"))
    blocks = stored(source.mapInArrow(_blocks, BLOCK), "phrase-blocks")
    parts = blocks.select("lang", F.explode(F.arrays_zip("words", "counts"))).select("lang", F.col("col.words").alias("word"), F.col("col.counts").alias("n"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    words, bits = _frequent_words(parts, least)
    ids = _with_ids(blocks, words)
    shard_bits = ((totals.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS).bit_length()

    levels: list[DataFrame] = []
    for size in range(2, longest + 1):
        levels.append(_frequent_phrases(ids, size, bits, shard_bits, least, levels[-1] if levels else None))
    phrases = levels[0].select("gram", "f")
    for level in levels[1:]:
        phrases = phrases.union(level.select("gram", "f"))
    counts = phrases.union(words.select(F.array("id"), "f"))

    # A phrase within a longer one of equal count is also within one that is a word longer.
    length = F.size("gram")
    inner = phrases.where(length > 2).select(
        F.explode(F.array(F.slice("gram", F.lit(1), length - 1), F.slice("gram", F.lit(2), length - 1))).alias("gram"), F.col("f").alias("outer")
    )
    inner = inner.groupBy("gram").agg(F.max("outer").alias("outer"))
    own = phrases.join(inner, "gram", "left").where(F.col("outer").isNull() | (F.col("outer") < F.col("f"))).select("gram", F.col("f").alias("a"))

    named = own.select("gram", F.posexplode("gram").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    named = named.groupBy("gram").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = named.select("gram", "lang", F.array_join("words.word", " ").alias("phrase"))
    cuts = (
        own.select("gram", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
        .select("*", F.slice("gram", F.lit(1), F.col("k")).alias("first"), F.slice("gram", F.col("k") + 1, length - F.col("k")).alias("rest"))
        .join(counts.select(F.col("gram").alias("first"), F.col("f").alias("l")), "first")
        .join(counts.select(F.col("gram").alias("rest"), F.col("f").alias("r")), "rest")
        .join(named, "gram")
        .join(totals, "lang")
    )
    # Exact: the products pass 64 bits, the quotient is at most 1000 * n / least.
    score = F.expr("(1000 * cast(a as decimal(38,0)) * n) div (cast(l as decimal(38,0)) * r)")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
