import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tripmart.llm.packing import WordTokenizer, pack_documents, plan_patterns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def reference_tokenizer():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return tokenizer


def made_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéßΣ'1") for _ in range(rng.randrange(1, 9)))
    odd = [None, "", " ", "It's  A\tTEST x y ́e é <|endoftext|>a", "ab" * 9000]
    return odd + [" ".join(word() for _ in range(rng.choice((3, 40, 300, 1500)))) for _ in range(80)]


def test_pieces_hold_every_id_once_and_fill_their_sequences(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")], "doc_id long, text string, offset string")
    rows = pack_documents(docs, PATH, capacity=1024).collect()
    tokenizer, documents, sequences = reference_tokenizer(), {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(documents[i], key=lambda r: r.start)[::2 if i == 7 else 1]:
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 1024) + 1


def test_patterns_use_each_piece_once_with_little_padding():
    rng = np.random.default_rng(2)
    lengths = np.unique(np.concatenate([np.arange(1, 128), np.arange(128, 4097, 64)]))
    counts = rng.integers(1, 3000, len(lengths))
    planned = plan_patterns(lengths, counts, 4096)
    assert (sum(copies * pattern for copies, pattern in planned) == counts).all()
    assert all(pattern @ lengths <= 4096 for _, pattern in planned)
    assert sum(copies for copies, _ in planned) <= 1.001 * (counts @ lengths) / 4096 + 1


def test_words_apart_give_the_ids_of_the_whole_text():
    texts = [t or "" for t in made_texts()]
    expected = [np.array(e.ids, "<u4").tobytes() for e in reference_tokenizer().encode_batch(texts, add_special_tokens=False)]
    with open(PATH, encoding="utf-8") as f:
        assert WordTokenizer(f.read()).encode(texts) == expected


def test_every_code_point_beside_punctuation_keeps_its_ids():
    points = [chr(i) for i in range(1, 0x20000) if not 0xD800 <= i < 0xE000]
    texts = ["पेड़, घर"] + [f"a{c}, b.{c}1'S {c}" for c in points]
    with open(PATH, encoding="utf-8") as f:
        words = WordTokenizer(f.read())
    expected = [np.array(e.ids, "<u4").tobytes() for e in reference_tokenizer().encode_batch(texts, add_special_tokens=False)]
    found = [ids for i in range(0, len(texts), 5000) for ids in words.encode(texts[i : i + 5000])]
    assert [t for t, a, b in zip(texts, found, expected) if a != b] == []


def test_long_words_are_not_remembered():
    with open(PATH, encoding="utf-8") as f:
        words = WordTokenizer(f.read())
    words.encode(["語" * 5000 + " " + "x" * 5000 + " short"])
    assert sum(map(len, [*words.words, *words.pieces])) < 20


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
