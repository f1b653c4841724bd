"""License signatures in texts, with DataFrame expressions alone.

A signature is a regular expression over the text's words, with a keyword that
any match contains and a priority.  Only signatures whose keyword occurs in a
text are tried on it.  A detection that lies within another of higher
priority, or within a longer one of the same priority, is suppressed, so "apache license
version 2" does not also count as an unversioned Apache license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.texts import id_and_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The phrases whose places are counted, with their labels.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Label, keyword, names of the license in prose, and its short identifier, all as words.
#: Names without the keyword have a row of their own, without an identifier.
LICENSES = [
    ("apache-2.0", "apache", "apache (?:software )?licen[sc]e,? (?:version |v )?2(?: 0)?", "apache 2 0"),
    ("apache-1.1", "apache", "apache (?:software )?licen[sc]e (?:version |v )?1 1", "apache 1 1"),
    ("mit", "mit", "mit(?: x11)? (?:style )?licen[sc]e", "mit"),
    ("mit-0", "mit", "mit no attribution licen[sc]e", "mit 0"),
    ("gpl-2.0", "general", "(?:gnu )?general public licen[sc]e (?:version |v )2", "gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public licen[sc]e (?:version |v )3", "gpl 3 0(?: only| or later)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e(?: (?:version |v )(?:2 1|3))?", "lgpl (?:2 1|3 0)(?: only| or later)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[sc]e(?: (?:version |v )3)?", "agpl 3 0(?: only| or later)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e", "gfdl 1 [123](?: only| or later)?"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd licen[sc]e|simplified bsd licen[sc]e", "bsd 2 clause"),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e", ""),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd licen[sc]e|(?:new|revised|modified) bsd licen[sc]e", "bsd 3 clause"),
    ("bsd", "bsd", "bsd (?:style )?licen[sc]e", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero|0) clause bsd licen[sc]e", "0bsd"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e,? (?:version |v )?2 0", "mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e,? (?:version |v )?1 1", "mpl 1 1"),
    ("epl", "eclipse", "eclipse public licen[sc]e(?: (?:version |v )?[12] 0)?", "epl [12] 0"),
    ("edl", "eclipse", "eclipse distribution licen[sc]e", "edl 1 0"),
    ("eupl", "european", "european union public licen[sc]e", "eupl 1 [12]"),
    ("cddl", "distribution", "common development and distribution licen[sc]e", "cddl 1 [01]"),
    ("cpl", "common", "common public licen[sc]e", "cpl 1 0"),
    ("isc", "isc", "isc licen[sc]e", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "zlib"),
    ("libpng", "libpng", "libpng licen[sc]e", "libpng(?: 2 0)?"),
    ("boost", "boost", "boost software licen[sc]e(?: (?:version |v )?1 0)?", "bsl 1 0"),
    ("busl", "business", "business source licen[sc]e(?: 1 1)?", "busl 1 1"),
    ("sspl", "server", "server side public licen[sc]e", "sspl 1 0"),
    ("elastic", "elastic", "elastic licen[sc]e(?: 2 0)?", "elastic 2 0"),
    ("unlicense", "unlicense", "the unlicense", "unlicense"),
    ("wtfpl", "want", "do what the fuck you want to public licen[sc]e", "wtfpl"),
    ("artistic", "artistic", "(?:perl )?artistic licen[sc]e(?: [12] 0)?", "artistic [12] 0"),
    ("python", "python", "python software foundation licen[sc]e", "(?:psf|python) 2 0"),
    ("python", "psf", "psf licen[sc]e", ""),
    ("php", "php", "php licen[sc]e(?: (?:version |v )?3 01)?", "php 3 01"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl"),
    ("ofl", "font", "(?:sil )?open font licen[sc]e(?: (?:version |v )?1 1)?", "ofl 1 [01]"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", "ms rl"),
    ("osl", "open", "open software licen[sc]e(?: 3 0)?", "osl 3 0"),
    ("afl", "academic", "academic free licen[sc]e", "afl [123] [01]"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source licen[sc]e", "ncsa"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "postgresql"),
    ("odbl", "database", "open (?:data commons )?(?:open )?database licen[sc]e", "odbl 1 0"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by", "commons", "creative commons attribution(?: (?:1|2|3|4) [05])?(?: international| unported| generic)? licen[sc]e", "cc by [1234] [05]"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?", "cc by sa [1234] [05]"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?", "cc by nc [1234] [05]"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative|atives|s)(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?", "cc by nd [1234] [05]"),
]

#: Label, keyword and wording of sentences and addresses that belong to one license.
SENTENCES = [
    ("mit", "charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "opensource", "opensource org licenses mit(?: license)?"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl-3.0", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl", "gnu", "gnu org licenses gpl(?: [23] 0)?"),
    ("lgpl", "gnu", "gnu org licenses lgpl(?: [23] [01])?"),
    ("bsd", "binary", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("boost", "boost", "distributed under the boost software license"),
    ("cc0", "waived", "waived all copyright and related or neighboring rights"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1234] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1234] [05]"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1234] [05]"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("proprietary", "confidential", "proprietary and confidential"),
    ("proprietary", "reserved", "all rights reserved"),
]


def signatures() -> list[tuple[str, str, str, int]]:
    """Label, keyword, pattern and priority of every signature, in the order in which ties are settled.

    Each license is known by its identifier tag, a grant ("licensed under ..."), its name
    with "terms of", and its bare name; identifiers weigh most, bare names least.
    """
    grant = "(?:licensed|released|distributed|available|published) under (?:the |a |an )?(?:terms (?:of|and conditions of) )?(?:the )?"
    rules = [(label, "spdx", f"spdx license identifier (?:{tag})", 4) for label, _, _, tag in LICENSES if tag]
    rules += [(label, keyword, wording, 3) for label, keyword, wording in SENTENCES]
    rules += [(label, keyword, f"{grant}(?:{names})", 3) for label, keyword, names, _ in LICENSES]
    rules += [(label, keyword, f"(?:terms|conditions|copy|text) of the (?:{names})", 2) for label, keyword, names, _ in LICENSES]
    rules += [(label, keyword, names, 1) for label, keyword, names, _ in LICENSES]
    return [(label, keyword, f"(?<= )(?:{pattern.replace(',?', '')})(?= )", priority) for label, keyword, pattern, priority in rules]


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """First and last word of each match; ``words`` are joined by single blanks, one more at either end."""
    hits = F.regexp_extract_all(words, pattern, F.lit(0))
    gaps = F.slice(F.split(words, pattern, -1), F.lit(1), F.size(hits))
    none = F.array().cast("array<struct<first:int,last:int>>")

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + _blanks(part["gap"])
        last = first + _blanks(part["hit"])
        return F.struct(last.alias("at"), F.concat(state["out"], F.array(F.struct(first.alias("first"), last.alias("last")))).alias("out"))

    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(parts, F.struct(F.lit(-1).alias("at"), none.alias("out")), step, lambda state: state["out"])


def _labelled(places: Column, label: Column, priority: Column) -> Column:
    return F.transform(places, lambda p: F.struct(p["first"].alias("first"), (-p["last"]).alias("minus_last"), (-priority).alias("minus_priority"), label.alias("label")))


def _unsuppressed(found: Column) -> Column:
    """Detections, sorted by first word and length, that no earlier one of the same or a higher priority covers."""
    start = F.struct(F.array(*[F.lit(-1)] * 5).alias("reach"), F.slice(found, 1, 0).alias("out"))

    def step(state: Column, hit: Column) -> Column:
        priority, last = -hit["minus_priority"], -hit["minus_last"]
        covered = F.array_max(F.slice(state["reach"], priority + 1, 5 - priority)) >= last
        reach = F.transform(state["reach"], lambda old, i: F.when(i == priority, F.greatest(old, last)).otherwise(old))
        return F.struct(reach.alias("reach"), F.when(covered, state["out"]).otherwise(F.concat(state["out"], F.array(hit))).alias("out"))

    return F.aggregate(found, start, step, lambda state: state["out"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, phrases, detections`` of every whole text.

    ``phrases`` are all places of the three plain license phrases,
    ``detections`` the unsuppressed signatures; both are arrays of
    ``(first, last, priority, label)`` in word positions from 0, empty where nothing is found.
    Null and empty texts have no words.
    """
    rules = signatures()
    table = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(f" {k}").alias("keyword"), F.lit(p).alias("pattern"), F.lit(n).alias("priority")) for a, k, p, n in rules])
    small = F.translate("text", UPPER, LOWER)
    gate = F.lower("text")
    gated = gate.contains("licen") | gate.contains("copyright") | gate.contains("permi") | gate.contains("public") | gate.contains("spdx") | gate.contains("cc0") \
        | gate.contains("reserved") | gate.contains("confidential") | gate.contains("creative") | gate.contains("software") | gate.contains("waived") | gate.contains("mozilla")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(small, BETWEEN, " ")), F.lit(" "))
    given = id_and_text(docs, id_col, text_col).select(id_col, F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"), F.when(gated, words).alias("words"))
    plain = F.concat(*[_labelled(_places(F.col("words"), F.lit(f"(?<= ){phrase}(?= )")), F.lit(label), F.lit(0)) for phrase, label in PHRASES])
    tried = F.filter(table, lambda rule: F.col("words").contains(rule["keyword"]))
    hits = F.flatten(F.transform(tried, lambda rule: _labelled(_places(F.col("words"), rule["pattern"]), rule["label"], rule["priority"])))
    found = given.select(id_col, "n_words", F.when(F.col("words").contains(" license "), plain).alias("phrases"), F.array_sort(hits).alias("hits"))

    def shown(hits: Column) -> Column:
        rows = F.transform(hits, lambda h: F.struct(h["first"].alias("first"), (-h["minus_last"]).alias("last"), (-h["minus_priority"]).alias("priority"), h["label"].alias("label")))
        return F.coalesce(rows, F.array().cast("array<struct<first:int,last:int,priority:int,label:string>>"))

    return found.select(id_col, "n_words", shown(F.col("phrases")).alias("phrases"), shown(_unsuppressed(F.col("hits"))).alias("detections"))
