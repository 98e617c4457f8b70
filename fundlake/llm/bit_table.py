"""A set of keys as a bit table of fixed size, small enough to send to every task whatever the corpus.

Tasks use it to leave out most rows that a later join would drop, before these
are exchanged. It may hold keys that were never added, never the other way round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def bit_table(slots: DataFrame) -> np.ndarray:
    """The table of the numbers in the only column of ``slots``, from 0 to 2**BITS - 1."""
    slot = F.col(slots.columns[0]) + 1
    parts = slots.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << BITS) // 8, np.uint8)
    for bucket, data in parts.toLocalIterator():
        table[(bucket - 1) * len(data) : bucket * len(data)] = np.frombuffer(data, np.uint8)
    return table


def in_table(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the numbers are in the table."""
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
