"""Removal of byte strings that occur more than once in a corpus, by prefix-free parsing.

A rolling hash over short grams sets triggers: each string of the given length
belongs to its smallest gram, so equal strings belong to equal triggers wherever
they stand.  The neighbouring strings of one trigger form a phrase, and the
corpus becomes a parse of phrases.  Phrases that occur twice settle all their
strings at once, which is most of a repetitive corpus.  Only distinct phrases that share a
trigger with another one enter the dictionary, whose suffixes are sorted
to find equal strings within phrases that differ elsewhere.

Texts are shuffled once, by row; everything else that moves is a few numbers a phrase,
combined before the shuffle, and the dictionary's phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import SLICE
from tripmart.session import checkpoint_dir

_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Bytes of dictionary phrases whose suffixes are sorted at once; those of one trigger stay together.
DICTIONARY_BYTES = 1_500_000


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes, composed from grams of doubling length."""
    grams, length, power = _BYTE_VALUES[data], 1, _BASE
    out, done = None, 0
    while True:
        if size & length:
            if out is None:
                out = grams
            else:
                kept = len(data) - done - length + 1
                out = out[:kept] * np.uint64(power) + grams[done:done + kept]
            done += length
        if done == size:
            break
        grams = grams[:-length] * np.uint64(power) + grams[length:]
        length, power = 2 * length, power * power % 2**64
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    span, low = 1, values
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    count = len(values) - width + 1
    return np.minimum(low[:count], low[width - span:width - span + count])


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, trigger and content hash of each phrase of a text of ``length`` bytes or more."""
    gram = max(1, length // 3)
    hashes = gram_hashes(data, gram)
    placed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    at = (window_minima(placed, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    end = np.append(start[1:], len(at)) - 1
    strings = gram_hashes(data, length)
    content = (strings[start] * np.uint64(3) ^ strings[end]) * np.uint64(_BASE) + (end - start).astype(np.uint64)
    return start, end - start + 1, hashes[at[start]], content


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` are equal to another one of them.

    The order of all suffixes by their first bytes is refined by doubling, up to ``length``.
    """
    rank = text.astype(np.int64)
    known = 1
    while known < length:
        step = min(known, length - known)
        pair = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pair, return_inverse=True)[1]
        known += step
    own = rank[starts]
    return np.bincount(own)[own] > 1


def _parse(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                rows = []
                for row, text in zip(part.column("row").to_pylist(), part.column("text").to_pylist()):
                    data = np.frombuffer(text, np.uint8)
                    if len(data) >= length:
                        start, count, trigger, content = phrases(data, length)
                        rows.append((np.full(len(start), row), start << 16 | count, trigger.view(np.int64), content.view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["row", "place", "trigger", "phrase"])

    return run


def _cut_phrases(length: int):
    """The bytes of the wanted phrases of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                out = []
                for row, text, wanted in zip(*(part.column(c).to_pylist() for c in ("row", "text", "wanted"))):
                    for place, trigger in {(w["place"], w["trigger"]) for w in wanted}:
                        start = place >> 16
                        out.append((trigger, row, start, text[start:start + (place & 0xFFFF) + length - 1]))
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["trigger", "row", "start", "bytes"])

    return run


def _sort_dictionary(length: int):
    """Runs of repeated strings within the phrases of a partition sorted by trigger."""

    def runs(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(r[3]) for r in rows])
        offsets = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        again = repeated_suffixes(np.frombuffer(b"".join(r[3] for r in rows), np.uint8), offsets[owner] + within, length)
        owner, within = owner[again], within[again]
        new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)))) if len(owner) else owner
        last = np.append(new[1:], len(owner)) - 1 if len(owner) else owner
        row, start = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        begin = start[owner[new]] + within[new]
        return pa.RecordBatch.from_arrays([pa.array(row[owner[new]]), pa.array(begin), pa.array(begin + within[last] - within[new] + length)], names=["row", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for item in zip(*(batch.column(c).to_pylist() for c in ("group", "row", "start", "bytes"))):
                if size > DICTIONARY_BYTES and item[0] != held[-1][0]:
                    yield runs(held)
                    held, size = [], 0
                held.append(item)
                size += len(item[3])
        if held:
            yield runs(held)

    return run


def _remove(whole_characters: bool):
    """Drop the bytes of all spans; overlapping and touching spans count as one."""

    def clean(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
        merged: list[list[int]] = []
        for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
            if merged and begin <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([begin, end])
        kept, at = [], 0
        for begin, end in merged:
            if whole_characters:  # a character goes only if all its bytes do
                while begin < end and text[begin] & 0xC0 == 0x80:
                    begin += 1
                while end > begin and end < len(text) and text[end] & 0xC0 == 0x80:
                    end -= 1
            kept.append(text[at:begin])
            at = end
        kept.append(text[at:])
        left = b"".join(kept)
        return left, len(text) - len(left), len(merged)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                texts = part.column("text").to_pylist()
                kept, removed, merged = zip(*map(clean, texts, part.column("spans").to_pylist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(list(map(len, texts)), pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(merged, pa.int64()), pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept``: each text without the bytes that a repeated string covers.

    A string of ``length`` bytes (at most 60,000) is repeated if it also starts anywhere else, in
    the same text or another.  All strings are judged on the input, every
    occurrence goes, and overlaps count.  ``n_spans`` counts the maximal runs of
    covered bytes; ``kept`` holds the remaining bytes.  With ``whole_characters`` a character
    goes only if all its bytes are covered, so that ``kept`` stays valid UTF-8.

    Null and short texts return whole.  A row given twice repeats itself: both
    lose their text if it has ``length`` bytes or more.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    checkpoint_dir(docs.sparkSession)
    given = given.withColumn("row", F.xxhash64("id", "text"))
    rows = given.repartition("row")
    parse = given.select("row", "text").mapInArrow(_parse(length), "row long, place long, trigger long, phrase long")

    # Phrases whose trigger occurs once hold no repeated string.
    shared = parse.groupBy("trigger").agg(F.count("*").alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high"))
    shared = shared.where("n > 1").select("trigger", (F.col("low") == F.col("high")).alias("same"))
    found = parse.join(shared, "trigger").checkpoint()
    mixed = found.where("not same")
    dictionary = mixed.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("at"))
    span = [F.shiftright("place", 16).alias("begin"), (F.shiftright("place", 16) + F.col("place").bitwiseAND(0xFFFF) + length - 1).alias("end")]
    whole = found.where("same").select("row", *span)
    again = mixed.join(dictionary.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select("row", *span)

    wanted = dictionary.select("trigger", "at.row", "at.place").groupBy("row").agg(F.collect_list(F.struct("place", "trigger")).alias("wanted"))
    cut = rows.select("row", "text").join(wanted, "row").mapInArrow(_cut_phrases(length), "trigger long, row long, start long, bytes binary")
    ordered = cut.withColumnRenamed("trigger", "group").repartition("group").sortWithinPartitions("group")
    partly = ordered.mapInArrow(_sort_dictionary(length), "row long, begin long, end long")

    spans = whole.unionByName(again).unionByName(partly).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    return rows.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(_remove(whole_characters), schema).withColumnRenamed("id", id_col)
