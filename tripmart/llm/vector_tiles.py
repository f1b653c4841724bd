"""Search of many query vectors among all vectors, laid out as tiles of a block matrix.

Vectors are dealt into blocks of rows, queries into blocks of their own, and each pair of
blocks is one group that a task searches.  A tile returns at most k rows for
each of its queries, so only short lists meet in the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, VECTOR_ROWS = 4096, 8192

#: (query ids, query vectors, ids, vectors, k) -> (query position, id, score) of each query's best rows but its own.
Tile = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector``: rows with an id and a vector of finite numbers, one for each id.

    Where an id comes more than once, its smallest vector in array order counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x))
    given = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"), finite.alias("finite"))
    return given.where("finite and vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def search_tiles(vectors: DataFrame, is_query: Column, k: int, tile: Tile, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best rows, higher scores first, then smaller ids.

    Vectors are compared with those of the same number of components.
    """
    sized = vectors.withColumn("size", F.size("vector"))
    counts = sized.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    query_blocks, vector_blocks = 1 + counts[1] // QUERY_ROWS, 1 + counts[0] // VECTOR_ROWS

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both sides number their blocks as int: equal int and long numbers hash to different partitions.
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("size", "q", "v")

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids = queries.vec_id.to_numpy(), rows.vec_id.to_numpy()
        at, found, score = tile(query_ids, np.stack(queries.vector.to_list()), ids, np.stack(rows.vector.to_list()), k)
        return pd.DataFrame({"query_id": query_ids[at], "vec_id": found, "score": score})

    queries = dealt(sized.where(is_query), "q", query_blocks, "v", vector_blocks)
    near = queries.cogroup(dealt(sized, "v", vector_blocks, "q", query_blocks)).applyInPandas(run, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
