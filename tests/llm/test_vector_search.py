import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import vector_tiles
from tripmart.llm.exact_topk import exact_topk
from tripmart.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def made_vectors():
    """Random vectors with ties, copies, skewed sizes and rows that take no part."""
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(600, 20)).astype(np.float32) * rng.choice([0.1, 1, 8], (600, 1)).astype(np.float32)
    rows[100:180] = rows[100]
    rows[300:320] = 0
    vectors = [[float(x) for x in r] for r in rows]
    vectors[5], vectors[6], vectors[7], vectors[40] = None, [math.nan] * 20, [None] * 20, [math.inf] + [0.0] * 19
    return vectors


def best(vectors, score, usable, k):
    out = []
    ids = [i for i, v in enumerate(vectors) if v and usable(v)]
    for q in ids:
        if q % 20 == 0:
            ranked = sorted((-score(vectors[q], vectors[i]), i) for i in ids if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    return out


def finite(v):
    return all(x is not None and math.isfinite(x) for x in v)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_nearest_neighbours_equal_brute_force(spark):
    vectors = made_vectors()
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)
    got = rows_of(nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 20))
    expected = best(vectors, lambda a, b: float((np.array(a) * np.array(b)).sum()), lambda v: finite(v) and any(v), 20)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], rtol=1e-13)


def test_exact_topk_equals_brute_force(spark):
    vectors = made_vectors()
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)
    whole = lambda v: [math.floor(64 * x) for x in v]
    got = rows_of(exact_topk(frame, F.col("vec_id") % 20 == 0, 20))
    assert got == best(vectors, lambda a, b: sum(x * y for x, y in zip(whole(a), whole(b))), finite, 20)


@pytest.fixture
def many_blocks(spark, monkeypatch):
    """Small blocks, each group in the partition that its key hashes to."""
    monkeypatch.setattr(vector_tiles, "QUERY_ROWS", 8)
    monkeypatch.setattr(vector_tiles, "VECTOR_ROWS", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_exact_topk_finds_rows_of_every_block(spark, many_blocks):
    test_exact_topk_equals_brute_force(spark)


def test_nearest_neighbours_finds_rows_of_every_block(spark, many_blocks):
    test_nearest_neighbours_equal_brute_force(spark)


def test_few_repeated_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0], 0), (0, [1.0, 2.0], 0), (3, [1.0, 1.0], 0), (4, [1.0], 0), (None, [1.0, 1.0], 0)], SCHEMA)
    for search in (nearest_neighbours, exact_topk):
        got = rows_of(search(frame, F.col("vec_id") % 20 == 0, 20))
        assert [g[:3] for g in got] == [(0, 1, 3)]
        assert search(frame.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0
