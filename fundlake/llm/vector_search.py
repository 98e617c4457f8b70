"""Exact top-k search by inner product with the threshold algorithm.

Candidate vectors are dealt to blocks of bounded size, queries likewise; each
pair of blocks is one small task group. Inside a block every dimension has a
list of its vectors sorted by value. The lists are read in step from the end
that favours the query, in ever longer stretches; a vector is scored in full
when a list first shows it. The best score that an unseen vector could still
have is the query against the values at the current depth: once it is below the
k-th score found, the query is done. Scores are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
FIRST_DEPTH = 16


def quantize(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector is null or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def threshold_top_k(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """Yield (query index, row indices, scores) with each query's k best rows of one block.

    A row with the query's own id takes no part; ties go to the smaller id.
    """
    n, dims = rows.shape
    order = np.argsort(rows, axis=0, kind="stable")  # per dimension, ascending
    values = np.take_along_axis(rows, order, axis=0)
    best_rows = [np.empty(0, np.int64)] * len(queries)
    best_scores = [np.empty(0, np.int64)] * len(queries)
    active, seen = np.arange(len(queries)), np.zeros(n, bool)
    depth, step = 0, FIRST_DEPTH
    while len(active):
        upto = min(n, depth + step)
        q = queries[active]
        shown = [order[depth:upto, (q < 0).any(axis=0)].ravel(), order[n - upto : n - depth, (q > 0).any(axis=0)].ravel()]
        fresh = np.unique(np.concatenate(shown)) if upto < n else np.arange(n)
        fresh = fresh[~seen[fresh]]
        seen[fresh] = True
        scores = q @ rows[fresh].T
        low, high = values[upto - 1], values[n - upto]
        bound = np.where(q > 0, q * high, q * low).sum(axis=1)
        going = np.ones(len(active), bool)
        for i, at in enumerate(active):
            mine = scores[i]
            if len(best_scores[at]) >= k:
                hit = np.flatnonzero(mine >= best_scores[at][-1])
            elif len(mine) > k + 1:
                hit = np.flatnonzero(mine >= np.partition(mine, len(mine) - k - 1)[len(mine) - k - 1])
            else:
                hit = np.arange(len(mine))
            hit = hit[row_ids[fresh[hit]] != query_ids[at]]
            if len(hit):
                r, s = np.concatenate([best_rows[at], fresh[hit]]), np.concatenate([best_scores[at], mine[hit].astype(np.int64)])
                top = np.lexsort((row_ids[r], -s))[:k]
                best_rows[at], best_scores[at] = r[top], s[top]
            # A tie with an unseen vector of smaller id is still open, so stop only below the k-th score.
            going[i] = upto < n and not (len(best_scores[at]) >= k and bound[i] < best_scores[at][-1])
        active, depth, step = active[going], upto, step * 4
    for at in range(len(queries)):
        yield at, best_rows[at], best_scores[at]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.int64())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles, whose product runs in BLAS, if every score stays below 2**53 and so is exact; else as they are."""
    largest = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (queries, rows)]
    return (queries, rows) if largest[0] * largest[1] * rows.shape[1] >= 2**53 else (queries.astype(np.float64), rows.astype(np.float64))


def top_k_inner_product(queries: DataFrame, candidates: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, <key>, score): each query's ``k`` best candidates, ties to the smaller key.

    Both inputs have a key and an array of integers. A candidate with the
    query's own key takes no part; all are returned if there are fewer than
    ``k``. Null keys and null or empty vectors are left out, exact repeated
    rows count once, and vectors are compared only with those of equal length.
    Scores are exact as long as they fit 64 bits.
    """
    def tidy(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("v"))
        return rows.where("id is not null and v is not null and size(v) > 0").distinct().withColumn("dims", F.size("v"))

    left, right = tidy(queries), tidy(candidates)
    n_left, n_right = left.count(), right.count()
    q_blocks, c_blocks = max(1, -(-n_left // BLOCK_ROWS)), max(1, -(-n_right // BLOCK_ROWS))

    def deal(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("id", "v", "dims", mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    q = deal(left, "qb", q_blocks, "cb", c_blocks)
    c = deal(right, "cb", c_blocks, "qb", q_blocks)

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        out = ([], [], [])
        if a.num_rows and b.num_rows:
            ids, row_ids = a["id"].to_numpy(), b["id"].to_numpy()
            q, r = _exact(_matrix(a["v"]), _matrix(b["v"]))
            for at, rows, scores in threshold_top_k(q, ids, r, row_ids, k):
                for column, part in zip(out, (np.full(len(rows), ids[at]), row_ids[rows], scores), strict=True):
                    column.append(part)
        columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in out]
        return pa.table(columns, names=["query_id", "id", "score"])

    keys = ("qb", "cb", "dims")
    found = q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    # At most k rows per query and block remain; keep the best k of them.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), (-F.col("hit.minus")).alias("score")
    )
