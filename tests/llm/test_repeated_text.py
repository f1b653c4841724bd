import random
from collections import Counter

from tripmart.llm.repeated_text import remove_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_texts():
    """Made-up texts with shared passages of many lengths, periodic stretches and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    passages = [" ".join(word() for _ in range(n)) for n in (5, 12, 30, 40, 41, 60, 200)]
    texts = [None, "", "short", "a" * 500, "xy" * 300, "ab" * 99, "ü" * 130]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            parts.append(" ".join(word() for _ in range(rng.randrange(0, 50))))
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts.append(rng.choice([passage, passage[cut:], passage[:cut]]))
        texts.append(rng.choice(["", " "]).join(parts))
    return texts + texts[10:14]


def test_equals_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "kept")
    for length in (200, 37):
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs, length, id_col="kept").collect()}
        assert got == dict(enumerate(plain(texts, length)))


def test_whole_characters_stay_valid(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    exact = plain(texts, 41)
    for r in remove_repeats(docs, 41, whole_characters=True).collect():
        r.kept.decode()
        assert 0 <= exact[r.doc_id][1] - r.n_removed <= 2 * exact[r.doc_id][2]
        assert r.n_removed + len(r.kept) == r.n_bytes


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q" + "0123456789" * 3), (1, "q" + "0123456789" * 3), (None, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs, 31).collect()) == [(0, 0), (31, 31), (31, 31)]
    assert remove_repeats(docs.limit(0), 31).count() == 0
