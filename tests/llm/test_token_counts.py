import itertools
import math
import os
import random

import pytest

from tripmart.llm.token_counts import WORD_START, sentencepiece_scores, token_counts, zipf_scores

SCORES = {WORD_START: -3.0, WORD_START + "a": -2.0, WORD_START + "ab": -2.5, "a": -2.2, "b": -2.1, "ab": -3.0, "ba": -3.3, "aba": -4.0, "é": -6.0}


def brute_force(word):
    """Fewest tokens among the best-scored of all segmentations; a character outside the vocabulary costs its bytes."""
    lowest = min(SCORES.values()) - 10
    found = []
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in SCORES or len(p) == 1 for p in parts):
            tokens = sum(1 if p in SCORES else len(p.encode()) for p in parts)
            found.append((round(sum(SCORES.get(p, len(p.encode()) * lowest) for p in parts), 9), -tokens))
    return -max(found)[1]


def test_counts_equal_the_best_of_all_segmentations(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé漢", (9, 9, 2, 1), k=rng.randrange(1, 10))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 12))) for _ in range(80)] + [None, "", " \n ", "ab", "ab", "ab" * 20000]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = token_counts(docs, SCORES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        split = (texts[row.doc_id] or "").split()
        assert row.n_words == len(split)
        if row.doc_id < len(texts) - 1:
            assert row.n_tokens == sum(brute_force(WORD_START + word) for word in split)
    assert max(r.n_tokens for r in rows) >= 20000
    assert token_counts(docs.limit(0), SCORES).count() == 0


def test_zipf_scores_are_probabilities_in_order():
    scores = zipf_scores(["a", "b", "c"])
    assert math.isclose(sum(map(math.exp, scores.values())), 1) and scores["a"] > scores["b"] > scores["c"]
    assert zipf_scores([]) == {}


def test_vocabulary_file_gives_scores():
    scores = sentencepiece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert scores[WORD_START + "the"] > scores[WORD_START + "house"]
    assert all(score == pytest.approx(score) and score < 0 for score in scores.values())
