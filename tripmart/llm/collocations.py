"""Phrases whose words occur together more often than apart, per language.

Frequent phrases are mined level by level.  A phrase can only be frequent if the phrase without
its last word and the one without its first are, so the frequent phrases of one length go into
a double-array trie that every task gets.  The tasks advance the states of all text positions
at once and count the words that follow an accepted phrase; Spark sums the counts.  A trie
holds ``TRIE_PHRASES`` phrases at most.  More are dealt to several tries, each counted in a
pass of its own, so memory stays bounded and no phrase is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpoint_dir

#: Phrases of one trie at most, and characters that a task counts together.
TRIE_PHRASES, BLOCK_CHARS = 1_000_000, 6_000_000
DIGITS = 16
#: Lower case, and one byte that no text holds for everything that ends a piece.
FOLD = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
BREAK = xxhash.xxh64_intdigest(b"\xff")
UNKNOWN = "und"


class DoubleArray:
    """A trie in two arrays: the child of state s by digit c lies at ``base[s] + c`` if ``check`` names s there.

    A word is the digits of its place among all words of the trie, so no state has more than
    ``DIGITS`` children.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one row of word hashes a phrase; row i ends in state ``accepting[i]``."""
        self.words, codes = np.unique(phrases, return_inverse=True)
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        self.accepting = np.zeros(len(phrases), np.int64)
        for column in codes.reshape(phrases.shape).T:
            for digit in digits(column, len(self.words)):
                self.accepting = self._children(self.accepting, digit)

    def _children(self, states: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Give the states children by these digits, in free slots at the end of the arrays."""
        edges, at = np.unique(states * DIGITS + digit, return_inverse=True)
        parents, labels = np.divmod(edges, DIGITS)
        _, owner, degree = np.unique(parents, return_inverse=True, return_counts=True)
        first, slots = len(self.base), 3 * len(edges) + DIGITS
        children, taken, claimed = np.empty(len(edges), np.int64), np.zeros(slots + DIGITS, bool), np.empty(slots + DIGITS, np.int64)
        rng = np.random.default_rng(0)
        for least, most in ((8, DIGITS), (4, 7), (1, 3)):  # states of many children choose first
            left = np.flatnonzero((degree[owner] >= least) & (degree[owner] <= most))
            while len(left):
                wanted = rng.integers(0, slots, len(degree))[owner[left]] + labels[left]
                claimed[wanted] = owner[left]
                lost = np.bincount(owner[left], taken[wanted] | (claimed[wanted] != owner[left]), len(degree))[owner[left]] > 0
                children[left[~lost]] = wanted[~lost] + first
                taken[wanted[~lost]] = True
                left = left[lost]
        self.base = np.append(self.base, np.zeros(len(taken), np.int32))
        self.check = np.append(self.check, np.full(len(taken), -1, np.int32))
        self.check[children] = parents
        self.base[parents] = children - labels
        return children[at]


def digits(codes: np.ndarray, width: int) -> list[np.ndarray]:
    """Digits of codes below ``width``, the first one first."""
    places = max(1, math.ceil(math.log(max(width, 2), DIGITS) - 1e-12))
    return [codes // DIGITS**place % DIGITS for place in reversed(range(places))]


def advance(base: np.ndarray, check: np.ndarray, states: np.ndarray, word: list[np.ndarray]) -> np.ndarray:
    """The state of every position after one more word, given by its digits; -1 where the trie has none."""
    for digit in word:
        child = base[states] + digit
        states = np.where((states >= 0) & (check[child] == states), child, -1)
    return states


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[str]]]:
    """Texts and their languages, as many at once as a task counts together."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            texts.append(text)
            langs.append(lang)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def word_hashes(texts: list[str], langs: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """All words, the place of each one's language in the sorted ones, the hash of both, and which words only end a piece."""
    split = [text.encode().translate(FOLD).replace(b"\xff", b" \xff ").split() + [b"\xff"] for text in texts]
    words = list(chain.from_iterable(split))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    names, place = np.unique(np.array(langs, object), return_inverse=True)
    spoken = np.repeat(place, [len(s) for s in split])
    seeds = np.array([xxhash.xxh64_intdigest(name, seed=1) for name in names], np.uint64)
    return words, spoken, (hashes ^ seeds[spoken]).view(np.int64), hashes == BREAK


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, hash, count`` of all words; a row without a word has its language's total."""
    names = ["lang", "word", "hash", "count"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in blocks(batches):
            words, spoken, hashes, breaks = word_hashes(texts, langs)
            known = sorted(set(langs))
            totals = np.bincount(spoken[~breaks], minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.nulls(len(known), pa.string()), pa.array([0] * len(known), pa.int64()), pa.array(totals)], names=names)
            place = np.flatnonzero(~breaks)
            distinct, first, times = np.unique(hashes[place], return_index=True, return_counts=True)
            at = place[first]
            yield pa.RecordBatch.from_arrays([pa.array([known[i] for i in spoken[at]], pa.string()), pa.array([words[i].decode() for i in at], pa.string()), pa.array(distinct), pa.array(times)], names=names)

    return texts.mapInArrow(run, "lang string, word string, hash long, count long").groupBy("lang", "word", "hash").agg(F.sum("count").alias("count"))


def longer_phrases(texts: DataFrame, frequent: DataFrame, size: int, least: int) -> DataFrame:
    """``lang, phrase, count`` of the phrases of ``size + 1`` words that occur ``least`` times, given those of ``size`` words."""
    context = texts.sparkSession.sparkContext
    tries = -(-frequent.count() // TRIE_PHRASES)
    dealt = frequent.withColumn("trie", F.pmod(F.xxhash64("phrase"), F.lit(max(tries, 1))))

    def counted(number: int) -> DataFrame:
        rows = dealt.where(F.col("trie") == number).select("lang", "phrase").toArrow()
        phrases = rows["phrase"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        trie = DoubleArray(phrases)
        phrase_of = np.full(len(trie.check), -1, np.int32)
        phrase_of[trie.accepting] = np.arange(len(phrases), dtype=np.int32)
        shared = context.broadcast((trie.words, trie.base, trie.check, phrase_of))
        named = context.broadcast((phrases, rows["lang"].combine_chunks().dictionary_encode()))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            alphabet, base, check, phrase_of = shared.value
            for texts, langs in blocks(batches):
                _, _, hashes, breaks = word_hashes(texts, langs)
                distinct, at = np.unique(hashes, return_inverse=True)
                code = np.minimum(np.searchsorted(alphabet, distinct), len(alphabet) - 1)
                first = np.where(alphabet[code] == distinct, 0, -1)
                spelled = digits(code, len(alphabet))
                places = max(len(hashes) - size, 0)
                listed = first[at] == 0
                state = advance(base, check, first, spelled)[at[:places]]
                for depth in range(1, size):
                    state = advance(base, check, np.where(listed[depth : places + depth], state, -1), [d[at[depth : places + depth]] for d in spelled])
                accepted = (state >= 0) & ~breaks[size:]
                if tries == 1:  # then the phrase from the next word on has to be in the same trie
                    accepted[:-1] &= state[1:] >= 0
                found = np.flatnonzero(accepted)
                pairs, times = np.unique(phrase_of[state[found]].astype(np.int64) << 32 | at[found + size], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(distinct[pairs & 0xFFFFFFFF]), pa.array(times)], names=["prefix", "word", "count"])

        def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases, langs = named.value
            for batch in batches:
                prefix = batch.column("prefix").to_numpy()
                whole = np.column_stack((phrases[prefix], batch.column("word").to_numpy()))
                offsets = np.arange(len(whole) + 1, dtype=np.int32) * (size + 1)
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(prefix)).cast(pa.string()), pa.ListArray.from_arrays(offsets, whole.ravel()), batch.column("count")], names=["lang", "phrase", "count"])

        sums = texts.mapInArrow(count, "prefix long, word long, count long").groupBy("prefix", "word").agg(F.sum("count").alias("count"))
        return sums.where(F.col("count") >= least).mapInArrow(spelled, "lang string, phrase array<long>, count long")

    if not tries:
        return frequent
    return reduce(DataFrame.unionByName, map(counted, range(tries))).checkpoint()


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose parts seldom occur apart.

    Words are folded to ASCII lower case and lie between blanks; phrases don't cross ``.,;:!?``
    or line ends.  ``a`` counts a phrase, at least ``least`` times, ``l`` and ``r`` its two parts at the cut with the lowest
    ``score``, two million times ``a`` over ``l + r``.  Phrases of which ``covered`` percent or more lie in one
    longer frequent phrase are left out.  ``n`` counts the language's words.  Ties go to the more frequent, then the
    smaller phrase.  A missing language is ``und``; a null text has no words.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"))
    kept = word_counts(texts).where(F.col("word").isNull() | (F.col("count") >= least)).checkpoint()
    words, totals = kept.where("word is not null"), kept.where("word is null").select("lang", F.col("count").alias("n"))
    levels = [words.select("lang", F.array("hash").alias("phrase"), "count")]
    for size in range(1, longest):
        levels.append(longer_phrases(texts, levels[-1], size, least))
    known = reduce(DataFrame.unionByName, levels)
    phrases = reduce(DataFrame.unionByName, levels[1:]).withColumnRenamed("count", "a")

    size = F.size("phrase")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("cut")), "right": F.slice("phrase", F.col("cut") + 1, size)})
    part = lambda side, name: known.select(F.col("phrase").alias(side), F.col("count").alias(name))
    wide = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").groupBy("lang", "phrase", "a").agg(F.min(F.struct(wide.alias("score"), "cut", "l", "r")).alias("lowest"))

    starts = F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start")
    inner = phrases.where(size > 2).select("phrase", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select("*", starts)
    within = inner.groupBy(F.slice("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    free = scored.join(within, "phrase", "left").where(F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}"))

    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"))
    near = free.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).select("lang", "phrase", "a", "lowest")
    spelled = near.select("*", F.posexplode("phrase").alias("at", "hash")).join(words.select("hash", "word"), "hash")
    spelled = spelled.groupBy("lang", "phrase", "a", "lowest").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    text = spelled.select("lang", "a", "lowest", F.array_join("words.word", " ").alias("phrase"))
    ranked = text.withColumn("rank", F.row_number().over(best.orderBy(F.desc("lowest.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
