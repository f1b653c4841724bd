"""Secrets in texts: labelled and well-formed ones, and weak ones whose other half stands nearby.

A credential often comes in parts: an access identifier, a secret and the endpoint that takes
them.  A short password, an unlabelled random-looking string, a user name or an address proves
nothing alone.  Such weak parts are joined by interval with parts of another role: the
identifier, the secret or the endpoint must lie within ``REACH`` characters in the same
paragraph.  Only then are they reported.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.texts import id_and_text, map_texts

#: Characters between two parts of one credential at most.
REACH = 200
ASCII = re.ASCII
KEYED = r"""["']?\x20*[:=]\x20*["']?"""

#: Kinds reported wherever they stand: name, role, pattern, and the least length of a match's last group.
CERTAIN = [
    ("assign", "secret", re.compile(rf"(password|passwd|secret|token|api_?key){KEYED}([A-Za-z0-9+/_.=-]+)", ASCII | re.I), 12),
    ("access", "identifier", re.compile(r"(AKIA[A-Z0-9]{14,})", ASCII), 18),
    ("hex", "secret", re.compile(r"([0-9a-f]{16,})", ASCII), 16),
]
#: Kinds reported only beside a part of another role: name, role, pattern.
WEAK = [
    ("short_secret", "secret", re.compile(rf"\b(?:password|passwd|passphrase|pwd|secret|token|api_?key|private_?key){KEYED}[^\s\"',;]{{4,}}", ASCII | re.I)),
    ("mixed_string", "secret", re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}", ASCII)),
    ("identifier", "identifier", re.compile(rf"\b(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|(?:access_?)?key_?id){KEYED}[^\s\"',;]{{3,}}", ASCII | re.I)),
    ("endpoint", "endpoint", re.compile(rf"\b(?:[a-z][a-z0-9+.-]{{1,15}}://[^\s\"'<>]+|(?:host(?:_?name)?|endpoint|server){KEYED}[^\s\"',;]{{4,}})", ASCII | re.I)),
]
KINDS = [kind for kind, *_ in CERTAIN + WEAK]
ROLES = ["identifier", "secret", "endpoint"]
ROLE_OF = np.array([ROLES.index(role) for _, role, *_ in CERTAIN + WEAK])
#: A weak part is labelled by one of these, or stands beside a certain one.
SIGN = re.compile("[:=]")
PARAGRAPH = re.compile(r"\n[\x20\t\r]*\n")
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def touches(starts: np.ndarray, ends: np.ndarray, other_starts: np.ndarray, other_ends: np.ndarray, reach: int) -> np.ndarray:
    """Which intervals have one of the others at most ``reach`` places away; -1 asks for a shared place."""
    if not len(other_starts):
        return np.zeros(len(starts), bool)
    order = np.argsort(other_starts, kind="stable")
    furthest = np.maximum.accumulate(other_ends[order])
    before = np.searchsorted(other_starts[order], ends + reach, "right")
    return (before > 0) & (furthest[np.maximum(before - 1, 0)] >= starts - reach)


def parts_of(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all possible parts of a credential."""
    found = []
    for kind, (_, _, pattern, least) in enumerate(CERTAIN):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[m.lastindex]) >= least]
    if found or SIGN.search(text):
        for kind, (_, _, pattern) in enumerate(WEAK, len(CERTAIN)):
            found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return found


def linked(texts: list[str]) -> list[list[dict]]:
    """The spans to report in each text, by start and kind."""
    rows = []
    shift = 0  # keeps texts and paragraphs further apart than any reach
    for number, text in enumerate(texts):
        parts = parts_of(text)
        if any(kind >= len(CERTAIN) for kind, *_ in parts):
            breaks = np.array([m.start() for m in PARAGRAPH.finditer(text)], int)
            scopes = np.searchsorted(breaks, [start for _, start, _ in parts], "right")
        else:
            breaks, scopes = (), [0] * len(parts)
        rows += [(number, kind, start, end, shift + int(scope) * 2 * REACH) for (kind, start, end), scope in zip(parts, scopes)]
        shift += len(text) + (len(breaks) + 1) * 2 * REACH
    spans: list[list[dict]] = [[] for _ in texts]
    if not rows:
        return spans
    number, kind, start, end, moved = np.array(rows).T
    a, b, role, certain = start + moved, end + moved, ROLE_OF[kind], kind < len(CERTAIN)
    reported = certain.copy()
    free = ~certain & ~touches(a, b, a[certain], b[certain], -1)
    for r in range(len(ROLES)):
        own = free & (role == r)
        # A user name and an address without a secret are no credential.
        partners = (certain | free) & (role != r if ROLES[r] == "secret" else role == ROLES.index("secret"))
        reported[own] = touches(a[own], b[own], a[partners], b[partners], REACH)
    for i in np.lexsort((kind, start, number)):
        if reported[i]:
            spans[number[i]].append({"kind": KINDS[kind[i]], "start": int(start[i]), "end": int(end[i])})
    return spans


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans``: secrets in each whole text, as kind, start and end (exclusive) in characters.

    Spans are sorted by start, then in the order of ``KINDS``.  Certain kinds may overlap each
    other; a weak span never overlaps a certain one.  An empty or null text has none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return map_texts(id_and_text(docs, id_col, text_col), lambda texts: {"spans": pa.array(linked(texts), pa.list_(span))}, {"spans": T.ArrayType(SPAN)})
