"""SimHash near-duplicates: fingerprints of word shingles, linked within a number of differing bits.

Two fingerprints that differ in at most d bits agree in one of d + 1 blocks of
bits.  Distinct fingerprints are therefore grouped by the value of each block,
and each group is joined with itself as a binary trie: pairs of nodes go down
together, collect the bits in which they differ, and are given up once these
exceed d.  A group returns a spanning forest of its links, never all pairs, and
the forests of all groups are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import components
from tripmart.llm.texts import id_and_text, map_texts
from tripmart.session import checkpoint_dir

SEED = 42
BITS = 64
#: Shingles whose bits are summed at once.
SHINGLE_BLOCK = 65_536
#: Fingerprints of one group that a task joins at once; larger groups are dealt out as pairs of parts.
GROUP_PART = 100_000
#: Node pairs followed at once, and pairs of fingerprints below which nodes are compared one by one.
FRONTIER, SMALL_PAIR = 500_000, 16


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint: each bit is the majority over the hashes of all shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BLOCK):
        part = hashes[start:start + SHINGLE_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (long) of every whole text; a text without words has fingerprint zero."""

    def work(texts: list[str]) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array([simhash(text, shingle_words) for text in texts], pa.int64())}

    return map_texts(id_and_text(docs, id_col, text_col), work, {"fingerprint": T.LongType()})


def forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of n items as the links a-b, one for each item that is not the first of its tree."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            child = np.flatnonzero(root != np.arange(n))
            return child, root[child]
        root = new


def trie_links(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all fingerprints within ``max_bits`` of each other in the same group.

    Both arrays are sorted by group and, within it, by unsigned fingerprint: a trie node is a range of them.
    """
    n = len(prints)
    ones = [np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int32))) for bit in range(BITS)]
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    ends = np.append(starts[1:], n)
    found_a, found_b, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    # Each entry: the next bit, and the ranges of both nodes with their differing bits so far.
    stack = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        a0, a1, b0, b1, _ = pairs
        small = (a1 - a0) * (b1 - b0) <= SMALL_PAIR
        if small.any() or bit < 0:
            s0, s1, t0, t1, _ = pairs[:, small]
            width = t1 - t0
            count = (s1 - s0) * width
            pair = np.repeat(np.arange(len(count)), count)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            i, j = s0[pair] + k // width[pair], t0[pair] + k % width[pair]
            near = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits)
            found_a.append(i[near])
            found_b.append(j[near])
            held += int(near.sum())
            if held > 4 * FRONTIER:
                a, b = forest(n, np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b, held = [a], [b], 0
            pairs = pairs[:, ~small]
        if bit < 0 or not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a1, b0, b1, differ = pairs
        a_mid, b_mid = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        other = a0 != b0
        children = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, differ]), np.stack([a_mid, a1, b_mid, b1, differ]),
            np.stack([a0, a_mid, b_mid, b1, differ + 1]), np.stack([a_mid, a1, b0, b_mid, differ + 1])[:, other],
        ], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        stack.append((bit - 1, children[:, keep]))
    return forest(n, np.concatenate(found_a), np.concatenate(found_b))


def _join_groups(max_bits: int):
    """Joins the groups of a partition sorted by group, as many at once as fit the part size."""

    def links(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((prints, groups))
        prints = prints[order]
        a, b = trie_links(prints, groups[order], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # the last group may go on
            if whole >= GROUP_PART:
                yield links(groups[:whole], prints[:whole])
                groups, prints = groups[whole:], prints[whole:]
        if len(groups):
            yield links(groups, prints)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    bounds = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1) * (max_bits + 1) + i
              for i, (low, high) in enumerate(zip(bounds, bounds[1:]))]
    keyed = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("block"))
    # A block value that very many fingerprints share is cut into parts, and every pair of parts is a group.
    sizes = keyed.groupBy("block").count().where(F.col("count") > GROUP_PART)
    parts = F.coalesce(F.ceil(F.col("count") / GROUP_PART), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other))))
    grouped = keyed.join(sizes, "block", "left").withColumn("parts", parts).select("block", "fingerprint", "parts", pair.alias("pair"))
    group = F.when(F.col("parts") == 1, F.col("block")).otherwise(F.xxhash64("block", "pair"))
    grouped = grouped.select(group.alias("group"), "fingerprint")
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_join_groups(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id``: each row's fingerprint in hexadecimal and the smallest id it is linked to.

    Links are transitive and a row is linked to itself, so a row without near
    duplicates is its own component.  Texts without words share fingerprint
    zero and are linked like any other.  Repeated rows return as often as they
    came; a null id is never the smallest unless a component has no other.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    firsts = found.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    placed = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
