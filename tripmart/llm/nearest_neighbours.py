"""Nearest neighbours by inner product: int8 tiles with error bounds, then floats for what survives.

A vector is kept as 8-bit integers and a scale.  The product of two such
vectors misses the true one by no more than their rounding errors allow, so a
pair is only dropped when even its upper bound stays below k lower bounds.
The result is exact; the integers only save work.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vector_tiles import search_tiles, usable

TILE_QUERIES, TILE_ROWS = 256, 4096


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Integers, scales, and the absolute sums of the true and of the rounded components."""
    scale = np.abs(vectors).max(1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole, scale, np.abs(vectors).sum(1), np.abs(whole.astype(np.int32)).sum(1) * scale


def int8_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k rows of largest inner product, without itself; equal products favour the smaller id."""
    q_int, q_scale, q_sum, _ = _quantised(queries)
    r_int, r_scale, _, r_sum = _quantised(rows)
    exact = np.float32 if queries.shape[1] * 127 * 127 < 2**24 else np.float64  # holds the integer products exactly
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for q in range(0, len(queries), TILE_QUERIES):
        some = slice(q, q + TILE_QUERIES)
        for r in range(0, len(rows), TILE_ROWS):
            part = slice(r, r + TILE_ROWS)
            product = (q_int[some].astype(exact) @ r_int[part].astype(exact).T).astype(np.float64)
            product *= q_scale[some, None] * r_scale[None, part]
            error = (q_scale[some, None] * r_sum[None, part] + q_sum[some, None] * r_scale[None, part]) * (0.5 + 1e-9)
            product[query_ids[some, None] == ids[None, part]] = -np.inf
            floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[some]])
            if product.shape[1] > k:
                floor = np.maximum(floor, np.partition(product - error, -k, axis=1)[:, -k])
            i, j = np.nonzero((product + error >= floor[:, None]) & (product > -np.inf))
            scores = (queries[q + i] * rows[r + j]).sum(1)
            for at, score, found in zip((q + i).tolist(), scores.tolist(), ids[r + j].tolist()):
                heap = heaps[at]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -found))
                elif (score, -found) > heap[0]:
                    heapq.heapreplace(heap, (score, -found))
    at = np.repeat(np.arange(len(heaps)), [len(h) for h in heaps])
    flat = [pair for heap in heaps for pair in heap]
    return at, np.array([-found for _, found in flat], np.int64), np.array([score for score, _ in flat], float)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for the rows where ``is_query`` (a condition on ``vec_id``) holds, the k nearest others.

    Vectors that are null, zero or hold a null or non-finite component take no part.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    return search_tiles(usable(vectors, id_col, vector_col).where(nonzero), is_query, k, int8_tile, "double")
