import random
import re
from itertools import product

from tripmart.llm.license_scan import LICENSES, PHRASES, SENTENCES, scan_licenses, signatures

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    joined = f" {' '.join(words)} "
    phrases = sorted((i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
    hits = []
    for order, (label, _, pattern, priority) in enumerate(signatures()):
        for m in re.finditer(pattern, joined):
            first = joined[:m.start()].count(" ") - 1
            hits.append((first, first + m.group().count(" "), priority, label))
    hits = sorted(hits, key=lambda h: (h[0], -h[1], -h[2], h[3]))
    kept = [h for i, h in enumerate(hits) if not any(g[1] >= h[1] and g[2] >= h[2] for g in hits[:i])]
    return len(words), phrases, kept


def test_equals_brute_force(spark):
    rng = random.Random(3)
    pieces = [
        "MIT License", "the Apache License, Version 2.0", "licensed under the MIT-license", "GNU General Public License v3", "mit licensé", "Kelvin K license",
        "SPDX-License-Identifier: Apache-2.0", "All rights reserved.", "mit", "license", "apache", "general public", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "released under the terms of the GNU Lesser General Public License version 2.1", "CC0 1.0 Universal", "ünï 漢字 𝒳 9", "\n--\t"]
    texts = [None, "", "...", "MIT LICENSE", "mit license " * 300] + [" ".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for r in scan_licenses(docs).collect():
        words, phrases, kept = plain(texts[r.doc_id])
        assert r.n_words == words
        assert sorted((p.first, p.label) for p in r.phrases) == phrases
        assert [tuple(d) for d in r.detections] == kept


def test_longer_and_stronger_detections_win(spark):
    docs = spark.createDataFrame([(1, "Licensed under the Apache License, Version 2.0. See also the MIT License.")], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert [(d.label, d.priority) for d in row.detections] == [("apache-2.0", 3), ("mit", 1)]
    assert scan_licenses(docs.limit(0)).count() == 0


def wordings(pattern):
    """Every text that a pattern of alternatives, options and character sets matches."""
    def read(at):
        branches, parts = [], []
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                branches.append(parts)
                parts, at = [], at + 1
                continue
            if pattern[at] == "(":
                some, at = read(at + 3)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                some, at = list(pattern[at + 1:end]), end
            else:
                some = [pattern[at]]
            at += 1
            if pattern[at:at + 1] == "?":
                some, at = [*some, ""], at + 1
            parts.append(some)
        return ["".join(chosen) for branch in [*branches, parts] for chosen in product(*branch)], at

    return read(0)[0]


def test_every_wording_contains_its_keyword():
    for _, keyword, pattern, _ in signatures():
        inner = pattern.removeprefix("(?<= )").removesuffix("(?= )")
        assert all(f" {keyword}" in f" {text}" for text in wordings(inner)), (keyword, inner)


def test_every_name_and_sentence_is_found(spark):
    texts = [text for names in [*(row[2] for row in LICENSES), *(row[2] for row in SENTENCES)] for text in wordings(names.replace(",?", ""))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(d) for d in r.detections] for r in scan_licenses(docs).collect()}
    assert all(found[i] and found[i] == plain(text)[2] for i, text in enumerate(texts))
    assert {"FreeBSD license": "bsd-2-clause", "PSF license": "python"} == {
        r.text: r.label for r in scan_licenses(spark.createDataFrame([("FreeBSD license",), ("PSF license",)], "text string").selectExpr("text as doc_id", "text")).selectExpr("doc_id as text", "detections[0].label as label").collect()}
