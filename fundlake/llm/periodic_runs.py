"""Stretches of text that repeat themselves: runs of words with a short period.

A run is a stretch of consecutive words in which words one period apart are
identical, that no neighbouring word extends. Runs of at least ``LEAST_WORDS``
words and ``LEAST_REPEATS`` periods are found exactly:

1. Every ``GRAM`` words in a row inside such a run occur twice in the text, so
   only stretches made of repeated word groups can hold one. Most texts have none.
2. The suffix automaton of a stretch has a tree of suffix links, in which the path
   from a prefix to the root holds all suffixes of that prefix. Appending a word
   recolours its path with the word's number. As in the access operation of a
   link-cut tree, the recoloured part falls into a few segments of one old colour
   each: the latest earlier end of these suffixes. The distance of both ends is a
   period if it is no longer than the longest suffix in the segment, since the two
   occurrences then touch: a square. Squares of one period and start make a run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import unused_name, whole_text

LEAST_WORDS = 24
LEAST_REPEATS = 3

# Up to (LEAST_WORDS + 5) / 3 words: longer groups at the ends of a run need not occur twice.
GRAM = 8

WORD = re.compile("[^\x20\x09-\x0d]+")
RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def repeated_stretches(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """(first word, word after the last) of all stretches that can hold a run."""
    n = len(words) - GRAM + 1
    if len(words) < LEAST_WORDS:
        return
    gram = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for width in (1, 2, 4):
        gram = gram[:-width] * np.uint64(0x9E3779B97F4A7C15) + (gram[width:] ^ (gram[width:] >> np.uint64(29)))
    order = np.argsort(gram, kind="stable")
    same = gram[order[1:]] == gram[order[:-1]]
    repeated = np.zeros(n + 2, np.int8)
    repeated[order[1:][same] + 1] = 1
    repeated[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated))
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if after - first + GRAM - 1 >= LEAST_WORDS:
            yield first, after + GRAM - 1


def _suffix_links(words: Sequence[str]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, the longest suffix of each state, and the state of each prefix."""
    after: list[dict[str, int]] = [{}]
    link, longest, states = [-1], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(after)
        after.append({})
        link.append(0)
        longest.append(n)
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            found = after[at][word]
            if longest[at] + 1 != longest[found]:
                split = len(after)
                after.append(after[found].copy())
                link.append(link[found])
                longest.append(longest[at] + 1)
                link[found] = split
                while at >= 0 and after[at].get(word) == found:
                    after[at][word] = split
                    at = link[at]
                found = split
            link[state] = found
        states.append(state)
        last = state
    return link, longest, states


def _heavy_tops(link: list[int], longest: list[int]) -> list[int]:
    """The top state of each state's heavy path: paths follow the child with most states below it."""
    down = np.argsort(longest, kind="stable").tolist()
    below = [1] * len(link)
    heavy = [0] * len(link)
    for state in reversed(down[1:]):
        parent = link[state]
        below[parent] += below[state]
        if not heavy[parent] or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in down:
        if heavy[state]:
            top[heavy[state]] = top[state]
    return top


def find_runs(words: Sequence[str]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least two periods, by start and period."""
    link, longest, states = _suffix_links(words)
    top = _heavy_tops(link, longest)
    # Colour segments of each heavy path as (longest suffix, colour), the one next to the root last.
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(states):
        below = -1
        while state > 0:
            path, size = segments[top[state]], longest[state]
            passed = []
            while path and path[-1][0] <= size:
                passed.append(path.pop())
            if path and (not passed or passed[-1][0] < size):
                passed.append((size, path[-1][1]))
            path.append((size, end))
            # From the leaf to the root; a colour counts where it is met first, with its longest suffix.
            for length, colour in reversed(passed):
                if colour != below and length >= end - colour:
                    ends[colour - length + 1, end - colour] = end
                below = colour
            state = link[top[state]]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def long_runs(words: Sequence[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs with enough words and repeats, by start and period."""
    return [
        (first + start, length, period)
        for first, after in repeated_stretches(words)
        for start, length, period in find_runs(words[first:after])
        if length >= max(LEAST_WORDS, LEAST_REPEATS * period)
    ]


def collapse(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run repeats: of each run its first period stays."""
    kept, at = [], 0
    for first, after in sorted((start + period, start + length) for start, length, period in runs):
        if after > at:
            kept += words[at:first]
            at = max(after, at)
    return kept + list(words[at:])


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``periodic``: n_words, runs and the collapsed text.

    Runs are ordered by start and period; words count from 0. The collapsed
    text has each run cut to its first period, its words joined by one space.
    A null, empty or blank text has no words, no runs and an empty collapsed
    text. Rows are independent: repeated rows give equal results, an empty table
    an empty one. A column already called ``periodic`` is replaced.
    """
    kept = [c for c in docs.columns if c != text and c.lower() != "periodic"]
    body = unused_name(docs, "body_")
    source = docs.select(*[F.col(f"`{c}`") for c in kept], whole_text(F.col(text)).alias(body))
    schema = source.drop(body).withColumn("periodic", F.lit(None).cast(RESULT)).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            sizes, found, collapsed = [], [], []
            for value in batch.column(len(kept)):
                words = WORD.findall(value.as_py())
                runs = long_runs(words)
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                collapsed.append(" ".join(collapse(words, runs) if runs else words))
            columns = [pa.array(sizes, pa.int64()), pa.array(found, run_type), pa.array(collapsed, pa.string())]
            periodic = pa.StructArray.from_arrays(columns, names=["n_words", "runs", "collapsed"])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], periodic], names=[*kept, "periodic"])

    return source.mapInArrow(search, schema)


def _strongest(runs: Column) -> Column:
    """The run with most repeats; of equals the first, then that with the shortest period."""

    def order(x: Column, y: Column) -> Column:
        # x.length / x.period against y.length / y.period without division.
        by_repeats = F.sign(y["length"] * x["period"] - x["length"] * y["period"])
        by_place = F.when(by_repeats == 0, F.sign(x["start"] - y["start"])).otherwise(by_repeats)
        return F.when(by_place == 0, F.sign(x["period"] - y["period"])).otherwise(by_place).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_digests(found: DataFrame) -> DataFrame:
    """Results of :func:`find_periodic_runs` as one flat row each: count, strongest run, and digests of all runs and the collapsed text."""
    runs = F.col("periodic.runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select(
        *[F.col(f"`{c}`") for c in found.columns if c != "periodic"],
        F.size(runs).cast("long").alias("n_runs"),
        F.when(F.size(runs) > 0, _strongest(runs)).alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed"), 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli")
    rest = [c for c in best.columns if c not in ("best", "runs_sha256", "collapsed_sha256")]
    return best.select(*[F.col(f"`{c}`") for c in rest], "best.*", exponent, "runs_sha256", "collapsed_sha256")
