"""Exact top-k by integer inner product: branch and bound over blocks of dimensions.

Vectors lie column-wise, so that one block of dimensions of all candidates is
read at a time.  After each block the best a candidate can still reach follows
from the length of what remains of both vectors; candidates that cannot reach
the k-th best are dropped and the rest are moved together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vector_tiles import search_tiles, usable

DIMENSIONS = 16


def bounded_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k rows of largest inner product, without itself; equal products favour the smaller id."""
    order = np.argsort(-np.abs(rows).mean(0), kind="stable")  # heavy dimensions first leave little to bound
    queries, rows = queries[:, order], rows[:, order]
    starts = range(0, rows.shape[1], DIMENSIONS)
    blocks = [np.ascontiguousarray(rows[:, s:s + DIMENSIONS].T) for s in starts]
    rest = [np.sqrt((rows[:, s + DIMENSIONS:] ** 2).sum(1)) for s in starts]
    query_rest = [np.sqrt((queries[:, s + DIMENSIONS:] ** 2).sum(1)) for s in starts]
    at, found, scores = [], [], []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        reached = np.zeros(len(alive))
        for b, start in enumerate(starts):
            block = blocks[b] if len(alive) > len(ids) // 2 else blocks[b][:, alive]
            more = query[start:start + DIMENSIONS] @ block
            reached = reached + (more[alive] if len(more) != len(alive) else more)
            if len(alive) > k:
                slack = rest[b][alive] * query_rest[b][q] * (1 + 1e-9)
                keep = reached + slack >= np.partition(reached - slack, -k)[-k] - 1e-6
                alive, reached = alive[keep], reached[keep]
        exact = rows[alive].astype(np.int64) @ query.astype(np.int64)
        best = np.lexsort((ids[alive], -exact))[:k]
        at.append(np.full(len(best), q))
        found.append(ids[alive][best])
        scores.append(exact[best])
    return np.concatenate(at), np.concatenate(found), np.concatenate(scores)


def exact_topk(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest integer products for the rows where ``is_query`` (a condition on ``vec_id``) holds.

    Each component x counts as ``floor(scale * x)``; products must stay below 2**53.  Vectors
    that are null or hold a null or non-finite component take no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    return search_tiles(usable(vectors, id_col, vector_col).withColumn("vector", whole), is_query, k, bounded_tile, "long")
