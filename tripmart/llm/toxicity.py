"""Toxicity scores from a bag of subwords.

A word's vector is the mean over its hashed character n-grams, a text's vector
the mean over its words, and a linear softmax reads the label from it.  Both
layers are trained together, so a misspelling never seen in training shares
most of its vector with the word it stands for.

The model is fitted on a bounded sample of labelled texts.  It is linear up to
the softmax, so scoring needs one number for each word, which workers remember.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.texts import id_and_text, map_texts

#: Words that a text's mean is taken over, such groups taken from each harmless text, and trainings.
TELLING, HARMLESS_PARTS, TRAININGS = 2, 6, 2
WORD = re.compile(r"\w+")
BUCKETS, DIMENSIONS = 1 << 18, 8
STEPS, RATE, DECAY = 40, 0.05, 0.1
#: Factor on a text's mean vector, which speeds up training.
SCALE = 10.0
#: Words of fewer training texts are left out of training: they name a text, not a label.
MIN_TEXTS = 5
REMEMBERED_WORDS = 400_000
#: A longer run of word characters is a clause without spaces, joined words or encoded data.
LONGEST_WORD = 40
#: Characters of the pieces that such a run is read in, from one start to the next, and pieces scored at once.
PIECE, PIECE_STEP, PIECES_AT_ONCE = 12, 4, 10_000


def pieces(run: str) -> Iterator[str]:
    """The run as one word, or a long one's overlapping pieces, so that a term within it stands out as in a word."""
    if len(run) <= LONGEST_WORD:
        yield run
    else:
        yield from (run[i:i + PIECE] for i in range(0, len(run) - PIECE + PIECE_STEP, PIECE_STEP))


def words_of(text: str) -> list[str]:
    return list(chain.from_iterable(map(pieces, WORD.findall(text.lower()))))


def subwords(word: str) -> list[int]:
    """Buckets of the word and of its n-grams of 3 to 5 characters, its ends marked."""
    marked = f"<{word}>"
    grams = {marked, *(marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1))}
    return [zlib.crc32(gram.encode()) % BUCKETS for gram in grams]


@dataclass(frozen=True)
class Model:
    """What the softmax sees in each bucket, as log odds, and the log odds of a text without words."""

    odds: np.ndarray
    bias: float

    def word_odds(self, words: list[str]) -> np.ndarray:
        buckets = [subwords(word) for word in words]
        sizes = np.array(list(map(len, buckets)))
        flat = np.fromiter(chain.from_iterable(buckets), np.int64, int(sizes.sum()))
        return SCALE * np.add.reduceat(self.odds[flat], np.cumsum(sizes) - sizes) / sizes if words else np.empty(0)

    def run_odds(self, run: str) -> list[float]:
        """Log odds of a long run's most telling pieces, as many as a text's mean is taken over."""
        top = np.empty(0)
        for some in batched(pieces(run), PIECES_AT_ONCE):
            top = np.sort(np.concatenate((top, self.word_odds(list(some)))))[-TELLING:]
        return top.tolist()


def pooled(odds: np.ndarray) -> float:
    """Mean log odds of a text's most telling words; missing words count as neutral."""
    top = np.partition(odds, -TELLING)[-TELLING:] if len(odds) > TELLING else odds
    return float(top.sum()) / TELLING


def _lean(split: list[list[str]], labels: list[int]) -> dict[str, float]:
    """How far each word leans to toxic texts, in standard deviations of an even split."""
    share = sum(labels) / max(1, len(labels))
    toxic = Counter(chain.from_iterable(set(words) for words, label in zip(split, labels) if label))
    every = Counter(chain.from_iterable(map(set, split)))
    return {word: (toxic[word] - share * n) / math.sqrt(n) for word, n in every.items()}


def fit(texts: list[str], labels: list[int]) -> Model:
    """Train on the most telling words of the texts, and set the softmax's bias on texts kept aside.

    A toxic text is mostly harmless words, so the mean is taken over its few most
    telling ones: at first those that lean most to toxic texts, then
    those that the model itself finds.  Harmless texts teach by the words that
    look most toxic.
    """
    split = [words_of(text) for text in texts]
    aside = [i % 5 == 0 for i in range(len(split))]
    learned = [(words, label) for words, label, out in zip(split, labels, aside) if not out]
    lean = _lean(*map(list, zip(*learned))) if learned else {}
    model = Model(np.zeros(BUCKETS), 0.0)
    for _ in range(TRAININGS):
        parts, part_labels = [], []
        for words, label in learned:
            ranked = sorted(words if label else set(words), key=lean.__getitem__, reverse=True)
            for start in range(0, TELLING * (1 if label else HARMLESS_PARTS), TELLING):
                parts.append(ranked[start:start + TELLING])
                part_labels.append(label)
        model = _train(parts, np.array(part_labels, np.int64))
        vocabulary = list(lean)
        lean = dict(zip(vocabulary, model.word_odds(vocabulary).tolist()))
    kept = [(pooled(model.word_odds(words)), label) for words, label, out in zip(split, labels, aside) if out]
    return _calibrated(model, *map(np.array, zip(*kept))) if len({label for _, label in kept}) == 2 else model


def _calibrated(model: Model, found: np.ndarray, labels: np.ndarray) -> Model:
    """Scale and bias that make the pooled odds of unseen texts probabilities, by logistic regression."""
    center, spread = found.mean(), found.std() + 1e-9
    slope, bias = 1.0, 0.0
    for _ in range(3000):
        wrong = (1 / (1 + np.exp(-np.clip(slope * (found - center) / spread + bias, -30, 30))) - labels)
        slope -= 2.0 * ((wrong * (found - center) / spread).mean() + 1e-4 * slope)
        bias -= 2.0 * wrong.mean()
    slope = max(slope, 1e-3) / spread
    return Model(model.odds * slope, bias - slope * center)


def _train(split: list[list[str]], y: np.ndarray, seed: int = 0) -> Model:
    """Fit subword vectors and softmax together by Adam; both labels weigh the same."""
    seen_in = Counter(chain.from_iterable(map(set, split)))
    vocabulary = {word: i for i, word in enumerate(sorted(word for word, n in seen_in.items() if n >= MIN_TEXTS))}
    if not vocabulary or len(set(y.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 0.0 if not len(y) else 4.0 * (2 * y.mean() - 1))
    buckets = [subwords(word) for word in vocabulary]
    sizes = np.array(list(map(len, buckets)))
    grams = np.fromiter(chain.from_iterable(buckets), np.int64, int(sizes.sum()))
    gram_starts, gram_word = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    split = [[word for word in words if word in vocabulary] for words in split]
    lengths = np.array(list(map(len, split)))
    tokens = np.fromiter(map(vocabulary.__getitem__, chain.from_iterable(split)), np.int64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(split)), lengths)
    pairs = np.unique(owner * len(vocabulary) + tokens)  # a word counts once: its repeats say little more
    owner, tokens = np.divmod(pairs, len(vocabulary))
    share = np.float32(SCALE / TELLING)
    present, text_starts = np.unique(owner, return_index=True)

    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32), rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    balance = (0.5 / np.bincount(y, minlength=2))[y][:, None]
    for step in range(1, STEPS + 1):
        vectors, softmax, bias = weights
        words = np.add.reduceat(vectors[grams], gram_starts) / sizes[:, None].astype(np.float32)
        means = np.zeros((len(split), DIMENSIONS), np.float32)
        means[present] = np.add.reduceat(words[tokens] * share, text_starts)
        scores = means @ softmax + bias
        odds = np.exp(scores - scores.max(1, keepdims=True))
        wrong = (odds / odds.sum(1, keepdims=True) - np.eye(2)[y]) * balance
        to_text = wrong @ softmax.T
        to_word = np.stack([np.bincount(tokens, to_text[owner, d] * share, len(sizes)) for d in range(DIMENSIONS)], 1) / sizes[:, None]
        to_gram = np.stack([np.bincount(grams, to_word[gram_word, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        for w, a, b, g in zip(weights, first, second, (to_gram, means.T @ wrong, wrong.sum(0))):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= RATE * DECAY * w + RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-9)
    vectors, softmax, bias = weights
    trained = np.bincount(grams, minlength=BUCKETS) > 0
    return Model(np.where(trained, vectors @ (softmax[:, 1] - softmax[:, 0]), 0).astype(float), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``per_label`` rows of each label, the same ones on every run."""
    given = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    ids = None
    for label in (0, 1):
        some = given.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_label)
        ids = some if ids is None else ids.unionByName(some)
    found = docs.join(F.broadcast(ids.distinct()), F.col(id_col) == F.col("_id")).select(F.xxhash64("_id").alias("place"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), "_label")
    rows = sorted(map(tuple, found.collect()))
    return [text for _, text, _ in rows], [label for _, _, label in rows]


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", inside: bool = False) -> DataFrame:
    """``id_col, toxicity``: a score from 0 to 1 for every whole text, from its words alone.

    Empty and null texts get the score of a text without telling words.  With
    ``inside``, ``id_col`` is a whole row and the text one of its fields.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.odds, model.bias))
    odds: dict[str, float] = {}

    def work(texts: list[str]) -> dict[str, pa.Array]:
        fitted = Model(*shared.value)
        split = [WORD.findall(text.lower()) for text in texts]
        if len(odds) > REMEMBERED_WORDS:
            odds.clear()
        unseen = set(chain.from_iterable(split)).difference(odds)
        long = {run: fitted.run_odds(run) for run in unseen if len(run) > LONGEST_WORD}
        short = list(unseen.difference(long))
        odds.update(zip(short, fitted.word_odds(short).tolist()))

        def values(words: list[str]) -> np.ndarray:
            if long.keys().isdisjoint(words):
                return np.fromiter(map(odds.__getitem__, words), float, len(words))
            return np.array([x for word in words for x in (long[word] if word in long else (odds[word],))])

        found = np.array([pooled(values(words)) for words in split])
        return {"toxicity": pa.array(1 / (1 + np.exp(-np.clip(found + fitted.bias, -30, 30))))}

    made = {"toxicity": T.DoubleType()}
    return map_texts(docs.select(id_col), work, made, text_col) if inside else map_texts(id_and_text(docs, id_col, text_col), work, made)
