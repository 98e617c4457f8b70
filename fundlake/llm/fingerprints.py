"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases where its own content says so, and each phrase gets a
name. The names are cut into longer phrases the same way, level by level. Equal
passages therefore get the same phrases inside, wherever they stand in a text.

Cuts come from deterministic coin tossing: a symbol's label is the lowest bit in
which it differs from the symbol before, with the value of that bit. Neighbours
keep different labels, and four rounds leave at most six of them. A phrase starts
where a label is higher than both neighbours, so cuts depend on few symbols around.

The fingerprint keeps the smallest phrase names in ``REGISTERS`` registers; the
share of equal registers tells how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundlake.llm.common import unused_name, whole_text

REGISTERS = 64
DIGITS = 4
EMPTY = 16**DIGITS - 1

# Phrases of these levels count: about one and three words long.
LEVELS = (2, 3)

# Texts are parsed together up to so many bytes; a longer one in pieces of this size.
CHUNK_BYTES = 1 << 18

ROUNDS = 4
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _merge_repeats(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol for each stretch of equal ones, so that neighbours differ; ``first`` marks where texts start."""
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(symbols)))
    symbols, many = symbols[at], n > 1
    if symbols.dtype == np.uint32:
        # Bytes of the text: their number goes into the higher bits.
        symbols[many] |= (n[many] - 1).astype(np.uint32) << np.uint32(8)
    else:
        symbols[many] = _mix(symbols[many] * POWERS[1] + n[many].astype(np.uint64))
    return symbols, first[at]


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    for _ in range(ROUNDS):
        differs = symbols ^ np.roll(symbols, 1)
        place = np.bitwise_count(~differs & (differs - differs.dtype.type(1)))
        place[first] = 0
        symbols = (2 * place + ((symbols >> place) & symbols.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return symbols


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases that the symbols form, and which of them start a text."""
    symbols, first = _merge_repeats(symbols, first)
    labels = _labels(symbols, first)
    start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1)) & ~np.roll(first, -1) | first
    at = np.flatnonzero(start)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(np.append(at, len(symbols))))
    return _mix(np.add.reduceat(symbols * POWERS[place & 63], at)), first[at]


def phrase_names(texts: list[bytes], levels: tuple[int, ...] = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, name) of every phrase of these levels; empty texts have none."""
    sizes = np.array([len(t) for t in texts], np.int64)
    filled = np.flatnonzero(sizes)
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    first = np.zeros(len(symbols), bool)
    first[(np.cumsum(sizes) - sizes)[filled]] = True
    owners, names = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for level in range(1, max(levels) + 1) if len(filled) else ():
        symbols, first = _phrases(symbols, first)
        if level in levels:
            owners.append(filled[np.cumsum(first) - 1])
            names.append(symbols)
    return np.concatenate(owners), np.concatenate(names)


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprint of each text: the registers as hexadecimal numbers."""
    table = np.full((len(texts), REGISTERS), EMPTY, np.uint16)

    def note(owners: list[int], pieces: list[bytes]) -> None:
        owner, name = phrase_names(pieces)
        register, value = name % np.uint64(REGISTERS), (name >> np.uint64(40)) % np.uint64(EMPTY)
        np.minimum.at(table, (np.array(owners, np.int64)[owner], register.astype(np.int64)), value.astype(np.uint16))

    owners, pieces, held = [], [], 0
    for n, text in enumerate(texts):
        for at in range(0, len(text), CHUNK_BYTES):
            owners.append(n)
            pieces.append(text[at : at + CHUNK_BYTES])
            held += len(pieces[-1])
            if held >= CHUNK_BYTES:
                note(owners, pieces)
                owners, pieces, held = [], [], 0
    note(owners, pieces)
    width = REGISTERS * DIGITS
    digits = table.astype(">u2").tobytes().hex()
    return [digits[i : i + width] for i in range(0, len(digits), width)]


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the text as column ``name``.

    Equal texts have equal fingerprints. A null text counts as empty; its
    registers are all empty. Rows are independent. A column already called
    ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    body = unused_name(docs, "body_")
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.encode(whole_text(F.col(text)), "UTF-8").alias(body))
    schema = source.drop(body).withColumn(name, F.lit("")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column(len(kept)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(found, pa.string())], names=[*kept, name])

    return source.mapInArrow(add, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The estimated share of phrases that two texts have in common, from their fingerprints; 1 for equal ones.

    Registers agree with the probability j that a phrase of either text is in
    both; the phrases in common are 2 j / (1 + j) of the phrases of one text, for
    texts of equal length.
    """
    x, y = (np.frombuffer("".join(f).encode(), f"S{DIGITS}").reshape(-1, REGISTERS) for f in (a, b))
    empty = f"{EMPTY:x}".encode()
    used = ((x != empty) | (y != empty)).sum(axis=1)
    equal = ((x == y) & (x != empty)).sum(axis=1)
    return pd.Series(np.where(used == 0, 1.0, 2 * equal / np.maximum(equal + used, 1)))
