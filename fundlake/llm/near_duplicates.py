"""Near-duplicate texts by ProbMinHash, banding and exact verification.

A text is its five-word shingles. Exact copies are one text from the start.
Each shingle sends out arrivals of a Poisson process whose rate is its weight;
every arrival hits a random signature component, and the first arrival there
wins. A text is done once no later arrival can win anywhere. Two texts agree in
a component with their probability Jaccard similarity. Bands of components are
buckets, and texts that share a bucket are candidates; a link needs a Jaccard
similarity of the shingle sets of at least ``MIN_SIMILARITY``.

Every text is signed with weight 1 for each distinct shingle, so candidates are
found by the similarity that links need, however often a line repeats. A text
with repeated shingles is also signed with their counts as weights.

Buckets can be huge, so pairs are not listed. First every text is compared with
two texts of each of its buckets: the most central one and a random one. That
connects nearly all of a group of copies with a number of comparisons that
grows with the group, not with its square. For buckets that are then still in
several parts an exact join finds the links that remain: similar sets must
share one of their rarest shingles (prefix filtering), and heavily changed
copies have rare shingles that nothing shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.bit_table import BITS, bit_table, in_table
from fundlake.llm.common import WORD_BREAKS, stored, unused_name, whole_text
from fundlake.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
GROUP_SHINGLES = 500_000

_ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = x + np.uint64(_ODD * (salt + 1) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of the text's word windows in order; a shorter text is one window of all its words."""
    words = text.translate(_SEPARATORS).split(" ")
    words = [w for w in words if w]
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = _mix(out ^ hashed[k : k + len(out)], k)
    return out


_SEPARATORS = str.maketrans(dict.fromkeys(WORD_BREAKS, " "))


def prob_min_hash(ids: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures (n x size) of n weighted sets given as flat arrays of element ids, weights and set numbers."""
    best = np.full(n * size, np.inf)
    signature = np.zeros(n * size, np.uint64)
    alone = np.bincount(owner, minlength=n)[owner] == 1
    signature.reshape(n, size)[owner[alone]] = ids[alone, None]
    ids, weights, owner = ids[~alone], weights[~alone], owner[~alone]
    time, arrival = np.zeros(len(ids)), 0
    while len(ids):
        uniform = (_mix(ids, 2 * arrival) >> np.uint64(11)).astype(np.float64) + 0.5
        time = time - np.log(uniform / 2.0**53) / weights
        place = owner * size + (_mix(ids, 2 * arrival + 1) % np.uint64(size)).astype(np.int64)
        np.minimum.at(best, place, time)
        won = best[place] == time
        signature[place[won]] = ids[won]
        # An element whose time has passed every component's best can win nothing more.
        going = time < best.reshape(n, size).max(axis=1)[owner]
        ids, weights, owner, time = ids[going], weights[going], owner[going], time[going]
        arrival += 1
    return signature.reshape(n, size)


def _band_keys(texts: list[str]) -> list[np.ndarray]:
    """The distinct buckets of each text: those of its shingle set and, if shingles repeat, those of its multiset too."""
    sets = [np.unique(shingle_hashes(t), return_counts=True) for t in texts]
    repeating = [i for i, (_, counts) in enumerate(sets) if counts.max() > 1]
    signed = [(ids, np.ones(len(ids))) for ids, _ in sets] + [(sets[i][0], sets[i][1].astype(np.float64)) for i in repeating]
    owner = np.repeat(np.arange(len(signed)), [len(ids) for ids, _ in signed])
    ids, weights = (np.concatenate([s[i] for s in signed]) for i in (0, 1))
    signature = prob_min_hash(ids, weights, owner, len(signed), BANDS * BAND_ROWS).reshape(len(signed), BANDS, BAND_ROWS)
    keys = np.broadcast_to(_mix(np.arange(BANDS, dtype=np.uint64), 7), (len(signed), BANDS)).copy()
    for row in range(BAND_ROWS):
        keys = _mix(keys ^ signature[:, :, row], row)
    out = list(keys.view(np.int64))
    for at, i in enumerate(repeating, len(sets)):
        out[i] = np.union1d(out[i], out[at])
    return out[: len(sets)]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """(text ids, texts) in groups of bounded total length."""
    for batch in batches:
        ids, texts, chars = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(key.as_py())
            texts.append(text.as_py())
            chars += len(texts[-1])
            if chars > 6 * GROUP_SHINGLES:
                yield ids, texts
                ids, texts, chars = [], [], 0
        if ids:
            yield ids, texts


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _groups(batches):
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(_band_keys(texts), pa.list_(pa.int64()))], names=["text_id", "bands"])


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _groups(batches):
        sets = [np.unique(shingle_hashes(t)).view(np.int64) for t in texts]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["text_id", "shingles"])


def text_id(text: Column) -> Column:
    """128 bits that identify a text; null for a text without words."""
    return F.when(F.btrim(whole_text(text), F.lit(WORD_BREAKS)) != "", F.unhex(F.md5(text)))


def _shingle_sets(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_id, shingles) of the wanted text ids; exact copies are read once."""
    wanted = stored(wanted.distinct(), "wanted-texts")
    first_bits = F.conv(F.hex(F.substring("text_id", 1, 4)), 16, 10).cast("long")
    table = bit_table(wanted.select(F.shiftright(first_bits, 32 - BITS)))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leave out nearly all other texts, and copies within a batch, before texts are exchanged."""
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">u4").reshape(-1, 4)
            once = np.unique(ids, axis=0, return_index=True)[1]
            yield batch.take(pa.array(np.sort(once[in_table(table, (ids[once, 0] >> (32 - BITS)).astype(np.int64))])))

    some = texts.mapInArrow(select, "text_id binary, text string")
    once = some.groupBy("text_id").agg(F.first("text").alias("text")).join(wanted, "text_id", "left_semi")
    return stored(once.mapInArrow(_shingle, "text_id binary, shingles array<long>"), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of text ids whose shingle sets are similar enough."""
    left = sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return stored(pairs.join(left, "a").join(right, "b").where(both >= MIN_SIMILARITY * (F.size("sa") + F.size("sb") - both)).select("a", "b"), "near-links")


def _links_between_parts(parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between different parts, from (text_id, part, late); one of both ends has to be late.

    Sets with a similarity of s share at least one of their first
    n - ceil(s * n) + 1 shingles in any common order. The order here is from
    the rarest shingle to the most frequent one.
    """
    sets = _shingle_sets(parts.select("text_id"), texts)
    tokens = sets.select("text_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = tokens.groupBy("shingle").agg(F.count("*").alias("texts"))
    ordered = tokens.join(counts, "shingle").groupBy("text_id", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("s"))
    length = F.col("n") - F.ceil(F.col("n") * MIN_SIMILARITY).cast("int") + 1
    # At the first shingle that two texts share, all that can still match lies from there on.
    prefixes = ordered.select("text_id", "n", F.posexplode(F.slice("s", F.lit(1), length)).alias("at", "x")).where("x.texts > 1")
    prefixes = prefixes.select("text_id", "n", (F.col("n") - F.col("at")).alias("ahead"), F.col("x.shingle").alias("shingle")).join(parts, "text_id")
    prefixes = stored(prefixes, "shingle-prefixes")
    late, other = prefixes.where("late").alias("x"), prefixes.alias("y")
    possible = F.least("x.ahead", "y.ahead") * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (F.col("x.n") + F.col("y.n")) - 1e-6
    pairs = late.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part")) & possible)
    ends = F.col("x.text_id"), F.col("y.text_id")
    return _verified(pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct(), sets)


def near_duplicate_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_id, class_text): every text that has a near duplicate, with the smallest text id of its class.

    Classes are connected components of similar texts.
    """
    texts = docs.select(text_id(F.col(text)).alias("text_id"), F.col(text).alias("text")).where("text_id is not null")
    signed = texts.mapInArrow(_sign, "text_id binary, bands array<long>").dropDuplicates(["text_id"])
    members = stored(signed, "signatures").select("text_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "bucket"), "shared-buckets")
    # The text with the most company over all its buckets is the likeliest original of a group of copies.
    company = shared.groupBy("text_id").agg(F.sum("size").alias("company"))
    ranked = shared.join(company, "text_id")
    leaders = ranked.groupBy("bucket").agg(
        F.max(F.struct("company", "text_id")).alias("top"), F.min(F.struct(F.xxhash64("text_id", "bucket"), "text_id")).alias("any")
    ).select("bucket", F.col("top.text_id").alias("leader"), F.col("any.text_id").alias("random"))
    led = stored(shared.select("bucket", "size", "text_id").join(leaders, "bucket"), "led-buckets")
    other = F.explode(F.array_distinct(F.array("leader", "random")))
    pairs = led.select("text_id", other.alias("other")).where("text_id != other")
    pairs = stored(pairs.select(F.least("text_id", "other").alias("a"), F.greatest("text_id", "other").alias("b")).distinct(), "first-pairs")
    links = _verified(pairs, _shingle_sets(pairs.select(F.col("a").alias("text_id")).union(pairs.select("b")), texts))
    parts = stored(_components(links), "near-parts")

    # In a bucket of two, the only pair has been compared.
    placed = led.where("size > 2").join(parts, "text_id", "left").select("bucket", "text_id", "leader", F.coalesce("class_text", "text_id").alias("part"))
    of_leader = parts.select(F.col("text_id").alias("leader"), F.col("class_text").alias("leader_part"))
    placed = placed.join(of_leader, "leader", "left").withColumn("late", F.col("part") != F.coalesce("leader_part", "leader"))
    placed = stored(placed.select("bucket", "text_id", "part", "late"), "bucket-parts")
    open_buckets = placed.groupBy("bucket").agg(F.max("late").alias("open")).where("open").select("bucket")
    remaining = placed.join(open_buckets, "bucket", "left_semi").groupBy("text_id", "part").agg(F.max("late").alias("late"))
    return _components(links.unionByName(_links_between_parts(stored(remaining, "remaining-texts"), texts)))


def _components(links: DataFrame) -> DataFrame:
    components = connected_components(links.select(F.col("a").alias("text_id")), links, node="text_id", src="a", dst="b")
    return components.withColumnRenamed("component", "class_text")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(<key>, class_id, class_size) for every row of ``docs``.

    Rows with the same ``class_id`` hold exact or near copies of each other; it
    is the smallest key among them. Null and blank texts are copies of nothing:
    their class is their own key, as is that of a text without copies.
    """
    rows = stored(docs.select(F.col(key).alias("key"), text_id(F.col(text)).alias("text_id")), "document-texts")
    classes = near_duplicate_texts(docs, text)
    per_text = rows.where("text_id is not null").groupBy("text_id").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    labelled = per_text.join(classes, "text_id", "left").withColumn("class_text", F.coalesce("class_text", "text_id"))
    labelled = stored(labelled, "text-classes")
    per_class = labelled.groupBy("class_text").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    named = labelled.join(per_class, "class_text").select("text_id", "class_id", "class_size")
    return rows.join(named, "text_id", "left").select(
        F.col("key").alias(key),
        F.when(F.col("text_id").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class of near duplicates: that with the smallest key (nulls last).

    Rows with null or blank texts all stay. Equal keys are told apart by the
    other columns; of rows that are equal in all columns one stays.
    """
    t, r = unused_name(docs, "text_id_"), unused_name(docs, "row_")
    row = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("rest"))
    marked = docs.withColumns({t: text_id(F.col(text)), r: row})
    counted = marked.where(F.col(t).isNotNull()).groupBy(F.col(t).alias("text_id"), F.col(r).alias("row")).agg(F.count("*").alias("n"))
    firsts = counted.groupBy("text_id").agg(F.min(F.struct("row", "n")).alias("first"))
    classes = near_duplicate_texts(docs, text)
    chosen = (
        firsts.join(classes, "text_id", "left")
        .groupBy(F.coalesce("class_text", "text_id").alias("class_text"))
        .agg(F.min(F.struct("first", "text_id")).alias("kept"))
    )
    kept = stored(chosen.select(F.col("kept.text_id").alias(t), F.col("kept.first.row").alias(r), F.col("kept.first.n").alias("n")), "kept-rows")
    own = [F.col(f"`{c}`") for c in docs.columns]
    single = marked.join(kept.where("n = 1").drop("n"), [t, r], "left_semi").select(*own)
    repeated = marked.join(kept.where("n > 1").drop("n"), [t, r], "left_semi").dropDuplicates([t]).select(*own)
    return single.unionByName(repeated).unionByName(marked.where(F.col(t).isNull()).select(*own))
