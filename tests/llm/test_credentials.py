"""All keys, passwords and names in these texts are made up for the tests."""

import re

from tripmart.llm import credentials, jobs

KEY, HEX = "AKIA" + "Q7Z" * 5, "0123456789abcdef" * 2
MIXED = "wJq4" * 8


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_credentials(docs.repartition(2)).collect()}
    return [found[i] for i in range(len(texts))]


def base_spans(text):
    """The certain kinds, stated plainly."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_certain_kinds_are_found_everywhere(spark):
    texts = [
        f'Token = "{HEX}"', f"é東 {KEY} {HEX}", "API_KEY:abcdefghijkl", "apikey='abcdefghijk'", "password = token: abcdefghijklmno", "ſecret=abcdefghijklmno",
        KEY[:17], KEY[:18], "AKIA" + KEY, HEX[:15], HEX[:16] + "g" + HEX, f"secret: {HEX}\n" * 50, None, "", "plain words", f"passwd  =  {MIXED}",
    ]
    for text, found in zip(texts, spans(spark, texts)):
        assert [s for s in found if s[0] in ("assign", "access", "hex")] == base_spans(text or "")


def test_weak_parts_need_their_other_half(spark):
    user, word, host = "user = bob", "password = hunter2", "https://db.example.org/x"
    far, block = " " * 20 + "word " * 60, "\n \n"
    lone = [user, word, host, MIXED, f"{user} {host}", f"{user}{far}{word}", f"{user}{block}{word}", f"{word} {MIXED}"]
    assert spans(spark, lone) == [[]] * len(lone)
    pairs = [f"{user}\n{word}", f"{word}, {host}", f"{KEY} {MIXED}", f"{user} token={HEX}"]
    kinds = [[kind for kind, *_ in found] for found in spans(spark, pairs)]
    assert kinds == [["identifier", "short_secret"], ["short_secret", "endpoint"], ["access", "mixed_string"], ["identifier", "assign", "hex"]]


def test_join_by_interval_equals_all_pairs():
    import numpy as np

    rng = np.random.default_rng(1)
    for reach in (-1, 0, 7):
        a, b = rng.integers(0, 500, 60), rng.integers(0, 500, 12)
        ends, others = a + rng.integers(1, 30, 60), b + rng.integers(1, 90, 12)
        near = [any(s <= end + reach and e >= start - reach for s, e in zip(b, others)) for start, end in zip(a, ends)]
        assert credentials.touches(a, ends, b, others, reach).tolist() == near


def test_query_counts_and_lists_spans(spark, tmp_path):
    import hashlib

    text = f"user: eve, token: {HEX}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.credential_spans(spark, str(tmp_path)).collect()}
    base = ",".join(f"{k}:{s}:{e}" for k, s, e in base_spans(text))
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 1)
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and rows[1].spans == "identifier:0:9," + base
    assert (rows[2].n_assign, rows[2].spans, rows[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
