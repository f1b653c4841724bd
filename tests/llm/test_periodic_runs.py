import numpy as np
import pytest

from tripmart.llm import periodic_runs as periodic


def longest_lyndon(ranks):
    smallest = lambda w: all(w < w[k:] + w[:k] for k in range(1, len(w)))
    return [max(j - i for j in range(i + 1, len(ranks) + 1) if smallest(ranks[i:j])) for i in range(len(ranks))]


def brute_runs(words, min_length, min_times):
    periods = {}
    for q in range(1, len(words) // min_times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, min_times * q):
                periods.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in periods.items())


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts():
    """Texts of few words, most of them partly periodic, with odd blanks between them."""
    rng = np.random.default_rng(8)
    texts = []
    for i in range(300):
        words = [chr(97 + k) for k in rng.integers(0, rng.integers(2, 9), rng.integers(1, 90))]
        a, p = rng.integers(0, len(words)), rng.integers(1, 12)
        tail = words[a : a + p]
        words[a:] = [tail[k % len(tail)] for k in range(len(words) - a)]
        texts.append(rng.choice([" ", "\n", " \t\x0b", "\x0c\r\n"]).join(words + (["é "] if i % 3 else []) + words[: i % 40]))
    return texts + ["", None, "  ", "word", "a " * 5000, "a b " * 3000 + "c " * 30, "\x1f \x1f " * 20] + texts[:3]


def test_grouping_gives_the_longest_lyndon_words():
    rng = np.random.default_rng(2)
    for _ in range(400):
        ranks = np.unique(rng.integers(0, rng.integers(1, 6), rng.integers(1, 22)), return_inverse=True)[1].tolist()
        assert periodic.lyndon_lengths(ranks) == longest_lyndon(ranks)


@pytest.mark.parametrize("min_length, min_times", [(24, 3), (6, 3), (5, 2)])
def test_runs_equal_a_brute_force(spark, min_length, min_times):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic.find_runs(docs.repartition(3), min_length, min_times).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = brute_runs(words, min_length, min_times)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapsed(words, runs)
        assert (row.strongest and tuple(row.strongest)) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)


def test_no_rows_and_too_few_periods(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic.find_runs(empty, 24, 3).collect() == []
    with pytest.raises(ValueError):
        periodic.find_runs(empty, 24, 1)
