import random

import numpy as np
import xxhash

from tripmart.llm.simhash import near_duplicates, trie_links


def plain_fingerprint(text, width=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(prints, max_bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None, 1), (1, "", 1), (2, "One", 1), (3, "one two", 1), (4, "ONE\ntwo", 1), (5, "x " * 5000, 1)]
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for copy in range(12):
            changed = list(words)
            for _ in range(copy % 5):
                changed[rng.randrange(len(changed))] = f"v{rng.randrange(99)}"
            rows.append((len(rows), " ".join(changed), 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, 4, 4).collect()}
    prints = {i: plain_fingerprint(text) for i, text, _ in rows}
    expected = plain_components(prints, 4)
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(rows) - 30


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, "k l m n o p")], "doc_id long, text string")
    got = sorted(((r.doc_id or -1), r.component_id or -1) for r in near_duplicates(docs, 4, 4).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (3, 3)]
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_trie_join_connects_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base[:, None] ^ flips ^ np.roll(flips, 1, 1)).T]))
    groups = np.zeros(len(prints), np.int64)
    a, b = trie_links(prints, groups, 3)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(prints))
    for _ in range(len(prints)):
        new = np.where(near, label[None, :], len(prints)).min(1)
        if (new == label).all():
            break
        label = new
    own = np.arange(len(prints))
    own[a] = b
    assert (own == label).all()
