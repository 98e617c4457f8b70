"""Counting quotient filters of word n-grams: compact, sorted, lossless counters that merge like sorted lists.

The word ids of an n-gram are packed into one number, and an invertible
permutation spreads these numbers evenly over their range. The top bits of the
result, the quotient, say where in the filter a counter lies; the remainder is
stored in full, so the n-gram can be read back and no two share a counter.
Quotients take about two bits a counter: for each of them a one per counter,
then a zero. The highest quotient bits name the shard a counter is merged in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIXERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def to_planes(values: np.ndarray, bits: int) -> bytes:
    """Numbers below 2**bits as bytes, all lowest ones first: the higher ones are mostly zeros, which compress to little."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].T.tobytes()


def from_planes(data: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    if n:
        stored = np.frombuffer(data, np.uint8).reshape(-1, n)
        wide[:, : len(stored)] = stored.T
    return wide.reshape(-1).view("<u8")


def _mix(x: np.ndarray, mixer: int, bits: int) -> np.ndarray:
    y = (x + np.uint64(1)) * np.uint64(mixer)
    y = (y ^ (y >> np.uint64(32))) * np.uint64(MIXERS[0])
    return (y ^ (y >> np.uint64(29))) & np.uint64((1 << bits) - 1)


@dataclass(frozen=True)
class Grams:
    """Packing of n-grams of ``size`` words whose ids have ``bits`` bits, into a left and a right half of at most 64 bits."""

    size: int
    bits: int

    def __post_init__(self):
        if self.size * self.bits > 126:
            raise ValueError(f"{self.size} words of {self.bits} bits do not fit a counter; count only words that occur more often")

    @property
    def right(self) -> int:
        return self.size * self.bits // 2

    @property
    def left(self) -> int:
        return self.size * self.bits - self.right

    def pack(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The permuted halves of the n-grams that start at these places of ``ids``."""
        b, rest, half = np.uint64(self.bits), np.uint64(64 - self.bits), np.uint64(self.right)
        high = low = np.zeros(len(starts), np.uint64)
        for k in range(self.size):
            high, low = (high << b) | (low >> rest), (low << b) | ids[starts + k].astype(np.uint64)
        left = ((low >> half) | (high << (np.uint64(64) - half))) & np.uint64((1 << self.left) - 1)
        right = low & np.uint64((1 << self.right) - 1)
        left = left ^ _mix(right, MIXERS[0], self.left)
        right = right ^ _mix(left, MIXERS[1], self.right)
        return left ^ _mix(right, MIXERS[2], self.left), right

    def unpack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The word ids, one row per n-gram."""
        left = left ^ _mix(right, MIXERS[2], self.left)
        right = right ^ _mix(left, MIXERS[1], self.right)
        left = left ^ _mix(right, MIXERS[0], self.left)
        half = np.uint64(self.right)
        high, low = left >> (np.uint64(64) - half), (left << half) | right
        ids = np.empty((len(left), self.size), np.int64)
        for k in reversed(range(self.size)):
            ids[:, k] = low & np.uint64((1 << self.bits) - 1)
            low, high = (low >> np.uint64(self.bits)) | (high << np.uint64(64 - self.bits)), high >> np.uint64(self.bits)
        return ids

    def count(self, left: np.ndarray, right: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams in order with their counts; ``n`` are the counts of the given ones, 1 each if None."""
        if self.size * self.bits <= 64 and n is None:
            both, n = np.unique((left << np.uint64(self.right)) | right, return_counts=True)
            return both >> np.uint64(self.right), both & np.uint64((1 << self.right) - 1), n
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.ones(len(left), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        firsts = np.flatnonzero(new)
        if n is None:
            return left[firsts], right[firsts], np.diff(np.append(firsts, len(left)))
        return left[firsts], right[firsts], np.add.reduceat(n[order], firsts) if len(firsts) else n[:0]

    def write(self, left: np.ndarray, right: np.ndarray, n: np.ndarray, shard_bits: int) -> list[dict]:
        """One filter per shard that has any of these sorted counters."""
        shard_bits = min(shard_bits, self.left)
        quotient_bits = min(self.left, max(shard_bits, len(left).bit_length()))
        below = np.uint64(self.left - quotient_bits)
        shards = np.arange((1 << shard_bits) + 1, dtype=np.uint64)[:-1] << np.uint64(self.left - shard_bits)
        edges = np.append(np.searchsorted(left, shards), len(left)).tolist()
        filters = []
        for shard, (first, after) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if first == after:
                continue
            part, size = left[first:after], after - first
            quotient = ((part >> below) - np.uint64(shard << (quotient_bits - shard_bits))).astype(np.int64)
            ones = np.zeros(int(quotient[-1]) + size, np.uint8)
            ones[quotient + np.arange(size)] = 1
            filters.append({
                "shard": shard,
                "size": size,
                "quotient_bits": quotient_bits,
                "quotients": np.packbits(ones).tobytes(),
                "left_rest": to_planes(part & np.uint64((1 << int(below)) - 1), int(below)),
                "right": to_planes(right[first:after], self.right),
                "counts": to_planes(n[first:after], int(n[first:after].max()).bit_length()),
            })
        return filters

    def read(self, f: dict, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted counters of a filter."""
        shard_bits, size = min(shard_bits, self.left), f["size"]
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(f["quotients"], np.uint8)))
        quotient = (ones - np.arange(size)).astype(np.uint64) + np.uint64(f["shard"] << (f["quotient_bits"] - shard_bits))
        left = (quotient << np.uint64(self.left - f["quotient_bits"])) | from_planes(f["left_rest"], size)
        return left, from_planes(f["right"], size), from_planes(f["counts"], size).astype(np.int64)
