import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import pitman_yor
from tripmart.llm.pitman_yor import score_texts


def made_texts(n=400):
    """Made-up texts with a long tail: as in natural text, many words occur once."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60_000)]
    weights = [1 / (i + 2) for i in range(60_000)]
    return [None, "", "Only ONE"] + [" ".join(rng.choices(words, weights, k=rng.randrange(1, 120))) for _ in range(n)]


def check_base(spark, texts):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    split = [(t or "").lower().split() + ["\n"] for t in texts]
    train = Counter(w for i, words in enumerate(split) if i % 3 for w in words)
    norm = sum(train.values()) + len(train) + 1
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(split):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in train for w in words), sum(train.values()))
        assert math.isclose(rows[i].base_score, sum(math.log10((train[w] + 1) / norm) for w in words), rel_tol=1e-9)
    return rows


def test_base_scores_are_exact_and_held_out_texts_gain(spark, monkeypatch):
    texts = made_texts()
    rows = check_base(spark, texts)
    held = [r for i, r in rows.items() if i % 3 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    monkeypatch.setattr(pitman_yor, "FREQUENT_PAIRS", 50)
    again = check_base(spark, texts)
    assert all(math.isclose(again[i].score, rows[i].score, rel_tol=1e-4) for i in rows)
    # With few restaurants, rare words share one; base scores stay exact.
    monkeypatch.setattr(pitman_yor, "VOCABULARY", 300)
    few = [r for i, r in check_base(spark, texts).items() if i % 3 == 0]
    assert sum(r.score for r in few) > 1.01 * sum(r.base_score for r in few)


def test_scores_do_not_depend_on_partitioning(spark):
    docs = spark.createDataFrame(list(enumerate(made_texts(150))), "doc_id long, text string")
    first, again, dealt = ({r.doc_id: r.score for r in score_texts(d, F.col("doc_id") % 3 != 0).collect()} for d in (docs, docs, docs.repartition(5)))
    assert all(math.isclose(first[i], other[i], rel_tol=1e-9) for other in (again, dealt) for i in first)


def test_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(3)
    size = 40
    pairs = Counter(zip((rng.zipf(1.5, 4000) % size).tolist(), (rng.zipf(1.5, 4000) % size).tolist()))
    known = {a * pitman_yor.PLACES + b: n for (a, b), n in pairs.items()}
    rows = spark.createDataFrame([(k, n, n) for k, n in known.items()], "key long, count long, total long")
    repeated, once = pitman_yor.repeated_pairs(rows, size)
    customers = np.bincount([a for a, _ in pairs], list(pairs.values()), size).astype(np.int64)
    seating = pitman_yor.fit(repeated, once, customers)
    assert math.isclose(seating.overall.sum(), 1, rel_tol=1e-6)
    for a in np.flatnonzero(customers > 100).tolist():
        keys = a * pitman_yor.PLACES + np.arange(size)
        count = np.array([known.get(k, 0) for k in keys.tolist()])
        tables = np.mean([pitman_yor.seat(count, seating.weight(keys), seating.discount, keys, k) for k in range(20)], axis=0)
        assert math.isclose((10.0 ** seating.log_chance(keys, count, tables)).sum(), 1, abs_tol=0.05)


def test_the_word_before_tells_the_next_one(spark):
    """Made-up texts in which each word has one successor: every word is as frequent as the others."""
    rng = random.Random(4)
    texts = [" ".join(f"w{(start + i) % 200}" for i in range(40)) for start in (rng.randrange(200) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect() if r.doc_id % 3 == 0]
    assert sum(r.score for r in held) > 0.2 * sum(r.base_score for r in held)


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = score_texts(docs, F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0)] * 2
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_equal_words_and_only_they_have_equal_hashes():
    block = pitman_yor.BLOCK
    texts = ["", " \t", "A b a", "ab ba AB", "x" * (2 * block) + " x", "y " + "é" * block + " Y", "ab\x1cab É é", "a" * (block - 1), "z" * block]
    hashes, sizes = pitman_yor.tokens(texts)
    words = [text.encode().lower().split() for text in texts]
    assert sizes.tolist() == [len(w) + 1 for w in words]
    flat = [word for w in words for word in [*w, b"\n"]]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
