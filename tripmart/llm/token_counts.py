"""Token counts under a unigram vocabulary.

The best segmentation of a word's first i characters depends on those
characters alone, so words with a common beginning share its scores.  The
distinct words of a slice are walked in sorted order, which is the depth-first
order of their trie: the scores along the current path are kept, and a word
only works out the characters below the point where it leaves the path.  The
count at the word's end is stored and every further occurrence looks it up.
"""

from __future__ import annotations

import math
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.texts import id_and_text, map_texts

WORD_START = "▁"
REMEMBERED_WORDS = 400_000


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Natural-log probabilities by Zipf's law for pieces listed from most to least frequent."""
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1))) if pieces else 0.0
    return {piece: -math.log(rank) - total for rank, piece in reversed(list(enumerate(pieces, 1)))}


def sentencepiece_scores(model_path: str) -> dict[str, float]:
    """Zipf scores over the ordinary pieces of a SentencePiece model, which lists them by frequency."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return zipf_scores([model.id_to_piece(i) for i in ordinary])


class WordCounts:
    """Token counts of words; characters outside the vocabulary cost one token for each UTF-8 byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.endings = {piece[start:] for piece in scores for start in range(len(piece))}
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the token count of each word, best score first, fewer tokens at a tie."""
        scores, endings = self.scores, self.endings
        path, best = "", [(0.0, 0)]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                score, used = best[end - 1]
                top = (score + size * self.byte_score, -used - size)
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece in scores:
                        top = max(top, (best[start][0] + scores[piece], -best[start][1] - 1))
                    elif piece not in endings:
                        break
                best.append((top[0], -top[1]))
            path = word
            self.counts[word] = best[-1][1]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [[WORD_START + word for word in text.split()] for text in texts]
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts.clear()
        self.learn(set(chain.from_iterable(split)).difference(self.counts))
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


def token_counts(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_tokens`` of every whole text.  Empty and null texts have none of either.

    ``scores`` is a vocabulary of log probabilities; pieces that begin a word
    start with U+2581.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    held: list[WordCounts] = []

    def work(texts: list[str]) -> dict[str, pa.Array]:
        if not held:
            held.append(WordCounts(shared.value))
        words, tokens = zip(*held[0].count(texts))
        return {"n_words": pa.array(words, pa.int64()), "n_tokens": pa.array(tokens, pa.int64())}

    return map_texts(id_and_text(docs, id_col, text_col), work, {"n_words": T.LongType(), "n_tokens": T.LongType()})
