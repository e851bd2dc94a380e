"""Nearest neighbours by a block matrix join.

Queries and candidates are packed into blocks. Each pair of blocks is a tile: the
products of the vectors rounded to 8-bit integers give every inner product up to a known
rounding error, so only candidates whose upper bound reaches the k-th best lower bound
are computed again from the original values. Heaps merge each query's best over all
tiles. No neighbour is lost: the error bound is proven, not estimated.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
#: Dimensions whose products of 8-bit integers add up exactly in 32-bit floats.
_EXACT_DIMENSIONS = 1024


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, and the lengths of each vector and of its rounding error."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    small = np.rint(x / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(x, axis=1), np.linalg.norm(x - small * scale, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of 8-bit vectors, by float matrix products that cannot round."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], _EXACT_DIMENSIONS):
        total += a[:, i : i + _EXACT_DIMENSIONS].astype(np.float32) @ b[:, i : i + _EXACT_DIMENSIONS].astype(np.float32).T
    return total


def tile_neighbours(q_ids, q, c_ids, c, k: int):
    """Per query of a tile its k nearest candidates: rows (query, candidate, score)."""
    (qi, qs, qn, qe), (ci, cs, cn, ce) = _rounded(q), _rounded(c)
    near = _products(qi, ci) * qs[:, None] * cs
    # |q.c - near| <= |q error| |c| + |q rounded| |c error|, and |q rounded| <= |q| + |q error|
    error = (qe[:, None] * cn + (qn + qe)[:, None] * ce) * (1 + 1e-9) + 1e-12 * qn[:, None] * cn
    near[q_ids[:, None] == c_ids] = -np.inf
    low = near - error
    bound = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(q), -np.inf)
    for i, least in enumerate(bound):
        left = np.flatnonzero((near[i] + error[i] >= least) & np.isfinite(near[i]))
        scores = (c[left] * q[i]).sum(axis=1)
        best = np.lexsort((c_ids[left], -scores))[:k]
        yield np.full(len(best), q_ids[i]), c_ids[left[best]], scores[best]


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of every query, in double precision.

    Candidates are all rows of ``vectors`` but those with the query's own id. Equal scores
    go to the smaller id. With fewer candidates than k, all are returned. Vectors that are
    null, empty, zero, or hold a null or non-finite component take no part, nor do null
    ids; vectors of different lengths do not meet. Of rows repeated with one id, only the
    one whose vector is last in order counts. Other columns are not read.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.where("id is not null and v is not null").where(finite & F.exists("v", lambda x: x != 0))
        return df.groupBy("id").agg(F.max("v").alias("v")).withColumn("size", F.size("v"))

    def blocks(df: DataFrame, length: int) -> tuple[DataFrame, int]:
        count = max(1, -(-df.count() // length))
        return df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))), count

    asked, n_query_blocks = blocks(usable(queries), QUERY_BLOCK)
    given, n_given_blocks = blocks(usable(vectors), CANDIDATE_BLOCK)
    # The grid of tiles: each query goes to every column of blocks and each candidate to every row.
    asked = asked.withColumnRenamed("block", "row").withColumn("column", _every(n_given_blocks))
    given = given.withColumnRenamed("block", "column").withColumn("row", _every(n_query_blocks))

    def tile(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": np.zeros(0, int), "id": np.zeros(0, int), "score": np.zeros(0)})
        found = tile_neighbours(q["id"].to_numpy(), np.stack(q["v"]), c["id"].to_numpy(), np.stack(c["v"]), k)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    keys = ("size", "row", "column")
    tiles = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(tile, "query_id long, id long, score double")

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for query, part in found.groupby("query_id"):
            best: dict[int, float] = {}
            for i, s in zip(part["id"], part["score"], strict=True):
                best[i] = max(s, best.get(i, s))
            nearest = heapq.nsmallest(k, ((-s, i) for i, s in best.items()))
            rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(nearest, 1)]
        return pd.DataFrame(rows, columns=["query_id", "rank", "id", "score"])

    part = F.pmod(F.xxhash64("query_id"), F.lit(n_query_blocks * 16))
    merged = tiles.groupBy(part.alias("part")).applyInPandas(merge, "query_id long, rank int, id long, score double")
    return merged.withColumnRenamed("id", id_col)
