"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern and every piece is
merged on its own.  The merges of a piece are driven by a segment tree over its
byte positions: a leaf holds the rank of the pair that starts there, the root
the leftmost pair of the lowest rank.  A merge touches three leaves, so a piece
of n bytes takes O(n log n) steps however long it is.

Encoding and decoding need no shuffle.  Each worker remembers the ids of the
words it has met, up to a fixed number, which only saves time.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import SLICE, id_and_text, map_texts

#: Unicode's White_Space characters.  Python's own \s has four control characters more.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the vocabulary, with white space spelt out.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Coarser cuts at which the split pattern always cuts too: a word with its leading blank, or white space.
WORD = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
REMEMBERED_WORDS = 600_000
#: Longest piece, in bytes, that is merged together with others.
BULK_BYTES = 64


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the leftmost pair of the lowest rank until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    none = len(ranks) * n + n
    leaves = 1 << (n - 1).bit_length()
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(leaf: int, value: int) -> None:
        node = leaves + leaf
        tree[node] = value
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                return
            tree[node] = low

    def pair(left: int, end: int) -> int:
        rank = ranks.get(piece[left:end])
        return none if rank is None else rank * n + left

    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != none:
        left = tree[1] % n
        right = after[left]
        end = after[right]
        after[left] = end
        put(right, none)
        if end < n:
            before[end] = left
            put(left, pair(left, after[end]))
        else:
            put(left, none)
        if before[left] >= 0:
            put(before[left], pair(before[left], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceMerger:
    """Merges many short pieces at once: one segment tree a row, all rows taking a merge in each step."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.base = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = rank
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[key] for key in self.pairs.tolist()])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``base`` where the vocabulary lacks it."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], self.base)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as packed 32-bit integers."""
        out = [b""] * len(pieces)
        classes: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > BULK_BYTES:
                out[i] = np.array(merge_piece(piece, self.ranks), "<i4").tobytes()
            else:
                classes.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for leaves, members in classes.items():
            for i, ids in zip(members, self._merge_rows([pieces[i] for i in members], leaves)):
                out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        sizes = np.array(list(map(len, pieces)))
        tokens = self.byte_ids[np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), np.uint8)].reshape(-1, leaves)
        after = np.tile(np.arange(1, leaves + 1), (len(pieces), 1))
        before = after - 2
        starts = np.arange(leaves) < sizes[:, None]
        none = self.base * leaves
        tree = np.full((len(pieces), 2 * leaves), none)
        first = np.where(starts[:, 1:], self._rank(tokens[:, :-1], tokens[:, 1:]), self.base)
        tree[:, leaves:-1] = np.where(first < self.base, first * leaves + np.arange(leaves - 1), none)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(rows: np.ndarray, leaf: np.ndarray, ranks: np.ndarray | None = None) -> None:
            node = leaves + leaf
            tree[rows, node] = none if ranks is None else np.where(ranks < self.base, ranks * leaves + leaf, none)
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], leaves)
            right = after[rows, left]
            end = after[rows, right]
            tokens[rows, left], after[rows, left], starts[rows, right] = rank, end, False
            put(rows, right)
            inner = end < sizes[rows]
            if not inner.all():
                put(rows[~inner], left[~inner])
            if inner.any():
                r, a, e = rows[inner], left[inner], end[inner]
                before[r, e] = a
                put(r, a, self._rank(tokens[r, a], tokens[r, e]))
            led = before[rows, left] >= 0
            if led.any():
                r, a = rows[led], left[led]
                b = before[r, a]
                put(r, b, self._rank(tokens[r, b], tokens[r, a]))
            rows = rows[tree[rows, 1] < none]
        flat, ends = tokens[starts].astype("<i4").tobytes(), (4 * np.cumsum(starts.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class TextEncoder:
    """Encodes slices of texts, remembering the ids of words and of their pieces as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merger = PieceMerger(ranks)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [WORD.findall(text) for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        unseen = {word: PIECE.findall(word) for word in set(chain.from_iterable(split)).difference(self.words)}
        pieces = list(set(chain.from_iterable(unseen.values())).difference(self.words))
        self.words.update(zip(pieces, self.merger.merge([piece.encode() for piece in pieces])))
        for word, parts in unseen.items():
            if len(parts) > 1:
                self.words[word] = b"".join(map(self.words.__getitem__, parts))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> TextEncoder:
    return TextEncoder(read_ranks(rank_file))


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> pa.BinaryArray:
    """Token bytes by rank; null where the vocabulary skips a rank."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _joined(ids: pa.ListArray, vocabulary: pa.BinaryArray) -> pa.BinaryArray:
    """The token bytes of each list of ids: the looked-up tokens lie one after the other, so only the ends are new."""
    tokens = vocabulary.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    if not len(tokens):
        return pa.array([b""] * len(ids), pa.binary())
    _, ends, data = tokens.buffers()
    first = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.frombuffer(ends, np.int32)[first]), data])


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of every whole text, without special tokens.

    An empty or null text has no ids.  Rows keep their number: repeated rows
    are encoded each.
    """
    with open(rank_path, "rb") as f:
        rank_file = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(texts: list[str]) -> dict[str, pa.Array]:
        return {"ids": _lists(_encoder(rank_file.value).encode(texts))}

    return map_texts(id_and_text(docs, id_col, text_col), work, {"ids": T.ArrayType(T.IntegerType())})


def decode(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, ids, bytes``: the bytes that the ids stand for.  Null ids give no bytes; an id outside the vocabulary raises."""
    with open(rank_path, "rb") as f:
        rank_file = encoded.sparkSession.sparkContext.broadcast(f.read())
    given = encoded.select(F.col(id_col), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                keys, ids = batch.slice(start, SLICE).columns
                yield pa.RecordBatch.from_arrays([keys, ids, _joined(ids, _vocabulary(rank_file.value))], names=[id_col, "ids", "bytes"])

    return given.mapInArrow(run, T.StructType([*given.schema.fields, T.StructField("bytes", T.BinaryType())]))
