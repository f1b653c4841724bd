import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tripmart.llm.byte_bpe import decode, encode, merge_piece, read_ranks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANK_FILE, "rb") as f:
        ranks = read_ranks(f.read())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def made_texts():
    """Made-up texts: white space of every kind, contractions, many scripts, control characters, very long pieces."""
    rng = random.Random(4)
    marks = "ab cdeE'stvrlm  \t\n\r\x1c\x1f\x85\xa0  　᠎​09٣²½,.!?-_é漢字🙂́ßǅ\x00"
    texts = ["", " ", "  ", "\n\n", "a  b", "it's we'LL they'll've", "<|endoftext|>", "x" * 70, "ab" * 3000, " " * 5000 + "x", "漢" * 400]
    texts += ["".join(rng.choices(marks, k=rng.randrange(1, 120))) for _ in range(600)]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20000)))
    return texts


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, library):
    texts = [*made_texts(), "same row", "same row"]
    docs = spark.createDataFrame([(i, text, [0]) for i, text in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = decode(encode(docs, RANK_FILE), RANK_FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library[0].encode_ordinary(texts[row.doc_id]), repr(texts[row.doc_id][:80])
        assert bytes(row.bytes) == texts[row.doc_id].encode()


def test_null_texts_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, None), (None, "a")], "doc_id long, text string")
    coded = encode(docs, RANK_FILE)
    assert sorted(len(r.ids) for r in coded.collect()) == [0, 0, 1]
    assert encode(docs.limit(0), RANK_FILE).count() == 0
    nothing = decode(coded.withColumn("ids", F.lit(None).cast("array<int>")), RANK_FILE)
    assert all(bytes(r.bytes) == b"" for r in nothing.collect())


def test_segment_tree_merges_leftmost_pair_of_lowest_rank(library):
    _, ranks = library
    rng = random.Random(5)
    for _ in range(300):
        piece = "".join(rng.choices("aehnrstino", k=rng.randrange(1, 40))).encode()
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while piece not in ranks:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        expected = [ranks[piece]] if piece in ranks else [ranks[p] for p in parts]
        assert merge_piece(piece, ranks) == expected
