"""Pairs of owners whose shared weight reaches a threshold.

The shared weight of two owners is the sum, over the items that both hold, of the
smaller of their weights. Every two owners may have to be compared, so a join on
the item makes rows for all pairs at all items, most of them for pairs that fall
short. Here owners are dealt into blocks instead, and each task compares two
blocks: only the pairs that reach the threshold become rows.

A task lays the weights of some owners of one block out as columns and goes
through the owners of the other one by one. The table of columns has a fixed
size, however many owners and items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each owner goes to so many tasks, of BLOCKS * (BLOCKS + 1) / 2 in all.
BLOCKS = 24

# Weights in the table of columns, its most columns, and the pairs that make up one batch of the result.
CELLS = 1 << 23
COLUMNS = 1024
BATCH_PAIRS = 200_000

PAIR = "a long, b long, common long, shared long"


def _pairs(group: pa.Table, least: int, links_only: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """(a, b, common, shared) of the pairs between the blocks ``low`` and ``high`` of the group, in parts."""
    owner, block = group.column("owner").to_numpy(), group.column("block").to_numpy()
    low, high = (group.column(c)[0].as_py() for c in ("low", "high"))
    items, weights = (group.column(c).combine_chunks() for c in ("items", "weights"))
    sizes = items.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    item, weight = items.flatten().dictionary_encode().indices.to_numpy(), weights.flatten().to_numpy()
    fits = np.add.reduceat(weight, ends - sizes).max() < 2**31
    weight = weight.astype(np.int32 if fits else np.int64)
    held = [slice(end - size, end) for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
    rows, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
    width = max(1, min(COLUMNS, max(CELLS // (int(item.max()) + 1), isqrt(CELLS // int(sizes.max())))))
    part = np.arange(len(owner))

    for at in range(0, len(others), width):
        columns = others[at : at + width]
        taken = np.concatenate([item[held[c]] for c in columns])
        present = np.unique(taken)
        line = np.full(int(item.max()) + 1, -1)
        line[present] = np.arange(len(present))
        table = np.zeros((len(present), len(columns)), weight.dtype)
        table[line[taken], np.repeat(np.arange(len(columns)), sizes[columns])] = np.concatenate([weight[held[c]] for c in columns])
        for row in rows if low != high else rows[: at + width]:
            lines, own = line[item[held[row]]], weight[held[row]]
            lines, own = lines[lines >= 0], own[lines >= 0]
            if own.sum() < least:
                continue
            smaller = table[lines]
            np.minimum(smaller, own[:, None], out=smaller)
            shared = smaller.sum(axis=0, dtype=weight.dtype)
            found = np.flatnonzero(shared >= least)
            if low == high:
                found = found[columns[found] > row]
            if links_only:
                # One link to each part that the row is not yet linked to; then they are all one part.
                found = found[part[columns[found]] != part[row]]
                joined, first = np.unique(part[columns[found]], return_index=True)
                found = found[first]
                if len(found):
                    part[np.isin(part, joined)] = part[row]
            if len(found):
                pair = owner[columns[found]]
                yield np.minimum(pair, owner[row]), np.maximum(pair, owner[row]), np.count_nonzero(smaller[:, found], axis=0), shared[found].astype(np.int64)


def pairs_by_shared_weight(holdings: DataFrame, least: int, links_only: bool = False) -> DataFrame:
    """(a, b, common, shared): owners a < b who share a weight of at least ``least``, and the number of items in common.

    ``holdings`` has one row per ``owner`` (long) and ``item`` with a whole ``weight``
    above 0; rows without an owner or item don't count. Pairs without a common
    item are never found. With ``links_only`` the result leaves out pairs whose
    owners other pairs connect already: it has the same connected components.
    """
    least = max(least, 1)
    owners = (
        holdings.where(F.col("owner").isNotNull() & F.col("item").isNotNull())
        .groupBy("owner")
        .agg(F.sum("weight").alias("total"), F.collect_list(F.struct("item", "weight")).alias("held"))
        .where(F.col("total") >= least)
        .select("owner", F.pmod(F.xxhash64("owner"), F.lit(BLOCKS)).alias("block"), F.col("held.item").alias("items"), F.col("held.weight").alias("weights"))
    )
    dealt = owners.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BLOCKS - 1).cast("long"))).alias("other")).select(
        "owner", "block", "items", "weights", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=["a", "b", "common", "shared"])

        for part in _pairs(pa.Table.from_batches(batches), least, links_only):
            parts.append(part)
            n += len(part[0])
            if n >= BATCH_PAIRS:
                yield told()
                parts, n = [], 0
        if parts:
            yield told()

    return dealt.groupBy("low", "high").applyInArrow(compare, PAIR)
