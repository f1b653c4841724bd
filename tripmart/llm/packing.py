"""Packing documents into training sequences of a fixed number of tokens, as a cutting-stock problem.

Documents are cut into full sequences and a rest.  The rests' lengths form a
histogram, and a linear program over patterns (how many pieces of each length
share a sequence) finds the fewest sequences.  Its columns are generated by a
knapsack over the current prices.  Rounded patterns are then dealt to the
pieces by their rank among those of equal length, which is arithmetic in a
join with the pattern table: no sequence is built on the driver or in one task.

Only the histogram and the patterns reach the driver.  Long rests are cut once
more, at a multiple of the grain, so the histogram has a bounded number of lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from operator import not_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import SLICE, id_and_text
from tripmart.session import checkpoint_dir

#: What a tokenizer of word pieces takes apart; characters below ``PLAIN`` are composed already and have been letters or not for long.
PIECE, PLAIN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"), "\u0300"
#: Words and pieces that a task remembers, none longer than so many characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 40
#: Pieces given to the tokenizer as one text.
JOINED = 50
#: Python splits words at these, the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Rests are cut at multiples of this many tokens.
GRAIN = 64
#: Pieces of one length that are ranked by one task.
RANKED_TOGETHER = 500_000
BROADCAST_ROWS = 1_000_000
#: The program ends when a new pattern could save less than this share of the sequences.
TOLERANCE = 1e-4


class WordTokenizer:
    """Token ids of texts by a tokenizer that treats words apart, remembering those of each word."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a piece
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _apart(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode many pieces as one text and tell them apart by the ids that end one."""
        groups = [pieces[i : i + JOINED] for i in range(0, len(pieces), JOINED)]
        for group, found in zip(groups, self._apart([" ".join(group) for group in groups])):
            stops = (4 * np.flatnonzero(self.ends[np.frombuffer(found, "<u4")]) + 4).tolist()
            if len(stops) == len(group):
                self.pieces.update(zip(group, (found[a:b] for a, b in zip([0, *stops], stops))))
            else:
                self.pieces.update(zip(group, self._apart(group)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        # The tokenizer lower-cases anyway; these two letters it treats otherwise than Python.
        lowered = [text if "Σ" in text or "İ" in text else text.lower() for text in texts]
        split = [text.split(" ") if any(c in text for c in SEPARATORS) else text.split() for text in lowered]
        if len(self.words) > REMEMBERED_WORDS // 2:  # they are quickly made again from their pieces
            self.words.clear()
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        found = [list(map(self.words.get, words)) for words in split]
        unseen = set(chain.from_iterable(compress(words, map(not_, ids)) for words, ids in zip(split, found)))
        mixed = {word for text, words in zip(lowered, split) if "Σ" in text or "İ" in text for word in words}
        plain = {word: (word,) if word.isalpha() else PIECE.findall(word) for word in unseen.difference(mixed) if word and (word.isascii() or max(word) < PLAIN)}
        new = set(chain.from_iterable(plain.values())).difference(self.pieces)
        self._learn_pieces(list(new))
        learned = {word: b"".join(map(self.pieces.__getitem__, pieces)) for word, pieces in plain.items()}
        whole = list(unseen.difference(plain))
        learned.update(zip(whole, self._apart(whole)))
        for words, ids in zip(split, found):
            for i in compress(range(len(ids)), map(not_, ids)):
                ids[i] = learned[words[i]]
        self.words.update(learned)
        for known, some in ((self.words, unseen), (self.pieces, new)):
            if max(map(len, some), default=0) > REMEMBERED_LENGTH:
                for long in [word for word in some if len(word) > REMEMBERED_LENGTH]:
                    del known[long]
        return list(map(b"".join, found))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def cuts(tokens: int, capacity: int, grain: int = GRAIN) -> list[int]:
    """Lengths of a document's pieces: full sequences, a multiple of the grain, and a rest of less than two grains."""
    full, rest = divmod(tokens, capacity)
    odd = rest % grain
    if odd and rest >= 2 * grain:
        return [capacity] * full + [rest - grain - odd, grain + odd]
    return [capacity] * full + [rest] * (rest > 0)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, start, length, ids_crc32, doc_tokens``: the pieces of each text's ids, ``end_id`` added at its end."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    given = id_and_text(docs, id_col, text_col)
    names = ("start", "length", "ids_crc32", "doc_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                rows = []
                for i, ids in enumerate(_tokenizer(definition.value).encode(part.column(1).to_pylist())):
                    ids, start = memoryview(ids + end), 0
                    for length in cuts(len(ids) // 4, capacity):
                        rows.append((i, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4))
                        start += length
                owner, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), *columns], names=[id_col, *names])

    return given.mapInArrow(run, T.StructType([given.schema.fields[0], *(T.StructField(n, T.LongType()) for n in names)]))


def fullest(lengths: np.ndarray, values: np.ndarray, limits: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length make the most valuable pattern, by dynamic programming over the capacity."""
    best, steps = np.zeros(capacity + 1), []
    for i in np.flatnonzero((values > 0) & (limits > 0) & (lengths <= capacity)):
        left, copies = min(int(limits[i]), capacity // int(lengths[i])), 1
        while left:
            taken = min(copies, left)
            size = taken * int(lengths[i])
            offer = best[:-size] + taken * values[i]
            better = offer > best[size:] + 1e-12
            np.copyto(best[size:], offer, where=better)
            steps.append((i, taken, size, better))
            left, copies = left - taken, 2 * copies
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    for i, taken, size, better in reversed(steps):
        if room >= size and better[room - size]:
            pattern[i] += taken
            room -= size
    return pattern


def plan_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Patterns with the number of sequences cut by each; together they use every piece exactly once."""
    left, planned = counts.copy(), []
    worth = lengths * (1 + 1e-6 * lengths)  # the fullest pattern, and of equally full ones that with the longest pieces
    large = np.flatnonzero(lengths >= 2 * GRAIN)  # shorter pieces fill any gap and need no program
    if len(large):
        sizes, wanted = lengths[large], counts[large]
        unit = int(np.gcd.reduce(np.append(sizes, capacity)))
        basis = np.diag(np.maximum(1, np.minimum(capacity // sizes, wanted))).astype(float)
        while True:
            inverse = np.linalg.inv(basis)
            used, prices = inverse @ wanted, inverse.sum(0)
            pattern = fullest(sizes // unit, prices, wanted, capacity // unit)
            if prices @ pattern <= 1 + TOLERANCE:
                break
            step = inverse @ pattern
            ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
            basis[:, int(np.argmin(ratio))] = pattern
        columns = np.zeros((len(large), len(lengths)), np.int64)
        columns[:, large] = basis.T.round()
        for column, copies in zip(columns, np.floor(used + 1e-6).astype(np.int64)):
            copies = min(int(copies), int((left[column > 0] // column[column > 0]).min()))
            if copies > 0:
                left -= copies * column
                filling = fullest(lengths, worth, left // copies, capacity - int(column @ lengths))
                planned.append((copies, column + filling))
                left -= copies * filling
    while left.any():  # what rounding leaves: at most a few sequences for each length
        pattern = fullest(lengths, worth, left, capacity)
        copies = int((left[pattern > 0] // pattern[pattern > 0]).min())
        planned.append((copies, pattern))
        left -= copies * pattern
    return planned


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; sequences hold at most ``capacity`` tokens without gaps.

    ``pieces`` may have any number of rows but should have few distinct
    lengths, none above ``capacity``; it is read twice and must return the same rows.
    """
    spark = pieces.sparkSession
    histogram = sorted((r[0], r[1]) for r in pieces.groupBy(length_col).count().collect())
    lengths, counts = (np.array([h[i] for h in histogram], np.int64) for i in (0, 1))
    runs, sequence, given_out = [], 0, np.zeros(len(lengths), np.int64)
    for copies, pattern in plan_patterns(lengths, counts, capacity):
        offset = 0
        for i in np.flatnonzero(pattern):
            each = int(pattern[i])
            runs.append((int(lengths[i]), int(given_out[i]), int(given_out[i]) + copies * each, each, sequence, offset))
            given_out[i] += copies * each
            offset += each * int(lengths[i])
        sequence += copies
    plan = spark.createDataFrame(runs, "_length long, _first long, _end long, _each long, _sequence long, _offset long")

    buckets = 1 + int(counts.max(initial=0)) // RANKED_TOGETHER
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets)))
    sizes = dealt.groupBy(F.col(length_col).alias("_of"), F.col("_bucket").alias("_in")).count()
    before = F.sum("count").over(Window.partitionBy("_of").orderBy("_in")) - F.col("count")
    sizes = sizes.select("_of", "_in", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(length_col, "_bucket").orderBy(*pieces.columns)) - 1
    ranked = dealt.withColumn("_place", place).join(F.broadcast(sizes) if buckets * len(lengths) <= BROADCAST_ROWS else sizes, (F.col(length_col) == F.col("_of")) & (F.col("_bucket") == F.col("_in")))
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_place"))
    placed = ranked.join(F.broadcast(plan), (F.col(length_col) == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        *pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col(length_col)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them: one row a piece, with its place in its document and in its sequence.

    Columns: ``id_col, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  An empty or null text is the end token alone.  Repeated rows are
    packed each.
    """
    checkpoint_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col).checkpoint(), capacity)
