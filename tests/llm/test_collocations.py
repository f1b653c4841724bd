import re
from collections import Counter
from fractions import Fraction

import numpy as np

from tripmart.llm import collocations as mined

WORDS = "the of a new york city Big apple état 東京 x".split()


def made_rows(seed=3, n=150):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = [WORDS[k] for k in rng.zipf(1.6, 30) % len(WORDS)]
        for k in range(0, 30, 7):
            words[k : k + 3] = ["new", "york", "city"] if rng.random() < 0.6 else ["New", "york"]
        text = "".join(w + rng.choice([" ", "  ", "\t", ", ", ".", "\n", "\r\n"], p=[0.8, 0.04, 0.04, 0.04, 0.04, 0.02, 0.02]) for w in words)
        rows.append((i, text, ["en", "de", None, "und"][i % 4]))
    return rows + [(n, None, "en"), (n + 1, "", "fr"), (n + 2, " .,; ", "en"), (n + 3, rows[0][1], "en"), (n + 4, "\x00   A", "en")]


def brute_force(rows, least, top, covered=80):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f >= covered * a and inside(q) for q, f in frequent.items()):
                continue
            score, _, left, right = min((int(Fraction(2000000 * a, found[p[:k]] + found[p[k:]])), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_a_brute_force(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, phrase string, count int")
    for least, top in ((30, 2000), (5, 7)):
        got = sorted(map(tuple, mined.collocations(docs.repartition(5), least=least, top=top).collect()))
        assert got == brute_force(rows, least, top) and got


def test_several_tries_and_small_blocks_change_nothing(spark, monkeypatch):
    rows = made_rows(4, 80)
    monkeypatch.setattr(mined, "TRIE_PHRASES", 9)
    monkeypatch.setattr(mined, "BLOCK_CHARS", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, mined.collocations(docs, least=10).collect())) == brute_force(rows, 10, 2000)


def test_no_rows_and_no_frequent_phrase(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mined.collocations(empty).collect() == []
    once = spark.createDataFrame([(1, "each word once", "en")], "doc_id long, text string, lang string")
    assert mined.collocations(once).collect() == []


def test_double_array_holds_exactly_its_phrases():
    rng = np.random.default_rng(5)
    phrases = np.unique(rng.zipf(1.4, (5000, 2)) % 900, axis=0)
    trie = mined.DoubleArray(phrases)
    every = np.array([(a, b) for a in trie.words[:60] for b in trie.words])
    state = np.zeros(len(every), np.int64)
    for column in np.searchsorted(trie.words, every).T:
        state = mined.advance(trie.base, trie.check, state, mined.digits(column, len(trie.words)))
    held = dict(zip(trie.accepting.tolist(), map(tuple, phrases.tolist())))
    known = set(held.values())
    for pair, end in zip(map(tuple, every.tolist()), state.tolist()):
        assert held.get(end) == (pair if pair in known else None)
