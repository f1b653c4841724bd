"""Stretches of text that repeat themselves word by word, found through Lyndon words.

Every run of period q holds a word sequence of length q that is smaller than all its
rotations, its Lyndon root, and that root is the longest Lyndon word starting at its place,
either in the order of the words or in the reversed order.  The first phase of a grouping
suffix sorter yields the longest Lyndon word of every place directly.  Roots are then
extended to both sides by longest common extensions.

A run that is long for its period repeats its own grams, so places that no repeated gram of
the text covers hold no part of a run and don't enter the sorter.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.texts import id_and_text, map_texts

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place of a sequence of small numbers.

    Suffixes lie in groups that share a prefix.  Taken from the largest group to the smallest,
    each suffix hands its prefix to the nearest place before it that lies in a smaller group;
    that place moves to a new group right after its old one.
    """
    n = len(ranks)
    at = np.argsort(ranks, kind="stable")
    starts = np.searchsorted(np.asarray(ranks)[at], ranks).tolist()
    held, where = at.tolist(), np.argsort(at).tolist()
    group, size, length, before = starts, [0] * n, [1] * n, [-1] * n
    for g in group:
        size[g] += 1
    end = n
    while end:
        first = group[held[end - 1]]
        members = sorted(held[first:end])
        takers: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = before[j]
            before[i] = j
            if j >= 0:
                takers[j] = takers.get(j, 0) + 1
        own = length[members[0]]
        end = first
        by_times: dict[int, list[int]] = {}
        for j, times in takers.items():
            by_times.setdefault(times, []).append(j)
        for times in sorted(by_times, reverse=True):
            moved = by_times[times]
            for j in moved:
                g = group[j]
                size[g] -= 1
                last, place = g + size[g], where[j]
                other = held[last]
                held[place], held[last] = other, j
                where[other], where[j] = place, last
            for j in moved:  # a group keeps its start; what left it begins where it now ends
                g = group[j]
                group[j] = g + size[g]
                length[j] += times * own
            for j in moved:
                size[group[j]] += 1
    return length


class CommonExtensions:
    """Names for all grams whose length is a power of two; equal names mean equal grams."""

    def __init__(self, ranks: np.ndarray):
        self.names = [ranks]
        while len(self.names[-1]) > 1 << len(self.names) - 1:
            last, half = self.names[-1], 1 << len(self.names) - 1
            pairs = last[:-half].astype(np.int64) << 32 | last[half:]
            names = np.unique(pairs, return_inverse=True)[1]
            if len(pairs) and names.max() == len(pairs) - 1:
                break  # all differ, so no longer gram repeats
            self.names.append(names)

    def reach(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many places agree from ``left`` and ``right`` on, to the right or (``step`` -1) to the left."""
        done = np.zeros(len(left), np.int64)
        for level in [*range(len(self.names) - 1, -1, -1)]:
            size, names = 1 << level, self.names[level]
            again = np.ones(len(left), bool)
            while again.any():  # the longest grams can follow each other
                a, b = (x + done if step > 0 else x - done - size + 1 for x in (left, right))
                inside = again & (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(names))
                again = inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)])
                done += again * size
        return done


def runs_of(ranks: np.ndarray, min_length: int, min_times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, sorted, of a sequence that ends in a number of its own."""
    n, found = len(ranks), set()
    if not n:
        return []
    extensions = CommonExtensions(ranks)
    for order in (ranks, ranks.max() - ranks):
        period = np.array(lyndon_lengths(order.tolist()))
        place = np.flatnonzero(np.arange(n) + period < n)
        place = place[ranks[place] == ranks[place + period[place]]]
        q = period[place]
        ahead = extensions.reach(place, place + q, 1)
        place, q, ahead = (x[ahead >= (min_times - 2) * q] for x in (place, q, ahead))
        back = extensions.reach(place - 1, place + q - 1, -1)
        length = back + q + ahead
        kept = length >= np.maximum(min_length, min_times * q)
        found.update(zip((place - back)[kept].tolist(), length[kept].tolist(), q[kept].tolist()))
    return sorted(found)


def repeated_grams(ranks: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Which places lie in a gram of this size that occurs twice in one text; a few others may be marked too."""
    n = len(ranks)
    marked = np.zeros(n, bool)
    if n < size:
        return marked
    with np.errstate(over="ignore"):
        gram, width = (ranks.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
        while width < size:
            step = min(width, size - width)
            gram = (gram[:-step] * np.uint64(0xBF58476D1CE4E5B9) ^ gram[step:] >> np.uint64(29)) + gram[step:]
            width += step
        gram = gram ^ owner[: len(gram)].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    ordered = np.sort(gram)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        first = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, gram), len(twice) - 1)] == gram)
        change = np.bincount(first, minlength=n + 1) - np.bincount(first + size, minlength=n + 1)[: n + 1]
        marked = np.cumsum(change)[:n] > 0
    return marked


def find_runs(docs: DataFrame, min_length: int, min_times: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, runs, strongest, collapsed``: the periodic stretches of each whole text.

    Words lie between ASCII blanks and are numbered from 0.  A run is a stretch that keeps
    its smallest period and that no neighbouring word extends, at least ``min_length`` words
    and ``min_times`` (2 or more) periods long.  ``runs`` is sorted by start and period, ``strongest`` has
    the greatest length for its period (ties: first start, then shortest period), and ``collapsed``
    is the text with each run cut to its first period, words joined by one space.  An empty
    or null text has no runs and an empty ``collapsed``.
    """
    if min_times < 2:
        raise ValueError("a run has two periods at least")
    gram = min_length - min_length // min_times

    def work(texts: list[str]) -> dict[str, pa.Array]:
        split = [text.encode().split() for text in texts]
        ends = np.cumsum([len(words) for words in split])
        number = dict(zip(set(chain.from_iterable(split)), count()))
        ranks = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(ends[-1]))
        owner = np.repeat(np.arange(len(split)), [len(words) for words in split])
        marked = np.flatnonzero(repeated_grams(ranks, owner, gram))
        # A stretch ends where the next marked place is no neighbour or lies in another text; a number of its own follows it.
        breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(owner[marked]) > 0)) + 1
        stretches = np.split(marked, breaks) if len(marked) else []
        parts = [part for i, stretch in enumerate(stretches) for part in (ranks[stretch], [len(number) + i])]
        origin = np.concatenate([np.append(stretch, -1) for stretch in stretches]) if stretches else np.array([], int)
        dense = np.unique(np.concatenate(parts), return_inverse=True)[1] if parts else np.array([], int)
        runs: list[list[dict]] = [[] for _ in split]
        for start, length, period in runs_of(dense, min_length, min_times):
            place = int(origin[start])
            text = int(owner[place])
            runs[text].append({"start": place - int(ends[text]) + len(split[text]), "length": length, "period": period})
        collapsed = []
        for words, own in zip(split, runs):
            if own:
                change = np.zeros(len(words) + 1, int)
                for r in own:
                    change[r["start"] + r["period"]] += 1
                    change[r["start"] + r["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            collapsed.append(b" ".join(words).decode())
        best = [max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for own in runs]
        run = pa.struct([(name, pa.int64()) for name in RUN.names])
        return {"runs": pa.array(runs, pa.list_(run)), "strongest": pa.array(best, run), "collapsed": pa.array(collapsed)}

    return map_texts(id_and_text(docs, id_col, text_col), work, {"runs": T.ArrayType(RUN), "strongest": RUN, "collapsed": T.StringType()})
