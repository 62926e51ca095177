"""Detection of license statements by ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import texts_as_bytes

FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double, spans array<struct<label:string,first:int,end:int,rule:string>>"

#: Phrases that name a license beyond doubt, with the label of each.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licenses: label, and a pattern of its name in lower-case words divided by single blanks.
NAMES = {
    "mit": r"(?:mit|expat|x11)",
    "apache-1.1": r"apache(?: software)?(?: license)?(?: version)? 1 1",
    "apache-2": r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?",
    "gpl-2": r"(?:gnu )?(?:general public license|gpl) ?(?:version |v )?2(?: 0)?",
    "gpl-3": r"(?:gnu )?(?:general public license|gpl) ?(?:version |v )?3(?: 0)?",
    "lgpl-2.1": r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v )?2 1",
    "lgpl-3": r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v )?3(?: 0)?",
    "agpl-3": r"(?:gnu )?(?:affero general public license|agpl) ?(?:version |v )?3(?: 0)?",
    "gfdl": r"(?:gnu )?(?:free documentation license|gfdl|fdl)(?: version)?(?: 1 [123])?",
    "bsd-2-clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)",
    "0bsd": r"(?:0bsd|zero clause bsd|bsd zero clause)",
    "isc": r"isc",
    "mpl-1.1": r"(?:mozilla public license|mpl)(?: version| v)? 1 1",
    "mpl-2": r"(?:mozilla public license|mpl)(?: version| v)? 2(?: 0)?",
    "epl-1": r"(?:eclipse public license|epl)(?: version| v)? 1(?: 0)?",
    "epl-2": r"(?:eclipse public license|epl)(?: version| v)? 2(?: 0)?",
    "cddl-1": r"(?:common development and distribution license|cddl)(?: version)?(?: 1(?: 0)?)?",
    "eupl": r"(?:european union public licen[cs]e|eupl)(?: version| v)?(?: 1 [012])?",
    "artistic-2": r"artistic(?: license)? 2(?: 0)?",
    "zlib": r"zlib(?: libpng)?",
    "bsl-1": r"boost(?: software)?(?: license)?(?: version)?(?: 1(?: 0)?)?",
    "unlicense": r"unlicense",
    "wtfpl": r"(?:wtfpl|do what the fuck you want to public license)",
    "python-2": r"(?:python software foundation|psf)(?: license)?(?: version)?(?: 2)?",
    "postgresql": r"postgresql",
    "ofl-1.1": r"(?:sil )?(?:open font license|ofl)(?: version)?(?: 1 1)?",
    "odbl": r"(?:open database license|odbl)(?: v?1(?: 0)?)?",
    "cc0": r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?",
    "cc-by": r"(?:cc by|creative commons attribution)",
    "cc-by-sa": r"(?:cc by sa|creative commons attribution share ?alike)",
    "cc-by-nd": r"(?:cc by nd|creative commons attribution no ?deriv\w*)",
    "cc-by-nc": r"(?:cc by nc|creative commons attribution non ?commercial)",
    "cc-by-nc-sa": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)",
    "cc-by-nc-nd": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\w*)",
}

#: Ways to state a license, the surest first: name, pattern around the name, confidence.
STATEMENTS = [
    ("tag", r"spdx license identifier {}(?: (?:only|or later))?", 1.0),
    ("grant", r"(?:licen[cs]ed|released|distributed|available|published|provided|covered|redistributed|shared) under (?:the )?(?:terms of )?(?:the )?(?:an? )?{}(?: licen[cs]e)?(?: version \d(?: \d)?)?", 0.95),
    ("terms", r"(?:terms|conditions) of (?:the |an? )?{}(?: licen[cs]e)?", 0.9),
    ("under", r"under (?:the |an? )?{} licen[cs]e", 0.9),
    ("field", r"licen[cs]e (?:is )?(?:the )?{}(?: licen[cs]e)?", 0.8),
    ("name", r"{} licen[cs]e", 0.7),
]

#: Passages of license texts themselves: label, pattern.
TEXTS = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse"),
    ("bsd-2-clause", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("zlib", r"this software is provided as is without any express or implied warranty"),
    ("public-domain", r"(?:dedicated to|released into|in) the public domain"),
    ("all-rights-reserved", r"all rights reserved"),
]

#: Only a text that holds one of these can match a rule.
KEYWORDS = (b"licen", b"spdx", b"apache", b"cc by", b" under ", b"permi", b"terms of", b"conditions of", b"public domain", b"all rights", b"neither the", b"this software", b"this is free")

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Rule(NamedTuple):
    name: str
    label: str
    pattern: re.Pattern
    keyword: bytes  # its matches hold this
    score: float


class Scan(NamedTuple):
    n_words: int
    base: list[tuple[str, int]]  # label and first word of each base phrase
    kept: list[tuple[int, int, Rule]]  # the detections that stand: first word, end word, rule


def _keyword(pattern: str) -> bytes:
    """The longest stretch of plain letters that every match must hold."""
    plain = re.sub(r"\((?:[^()]|\([^()]*\))*\)[?*]?|\[[^]]*\]|.[?*]|\\\w|\.\{.*?\}\??", "|", pattern)
    return max(plain.split("|"), key=len).encode()


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules in order of priority: license texts, then each way of stating each license."""
    listed = [("text", label, pattern, 0.95) for label, pattern in TEXTS]
    listed += [(way, label, around.replace("{}", name), score) for way, around, score in STATEMENTS for label, name in NAMES.items()]
    return [Rule(f"{way}:{label}", label, re.compile(rb"(?<![^ ])" + p.encode() + rb"(?![^ ])"), _keyword(p), score) for way, label, p, score in listed]


def scan(text: bytes) -> Scan:
    """Scan one whole text.

    A detection that lies within a longer one, or covers the same words as one
    of higher priority, is suppressed.
    """
    found = text.translate(_TO_WORDS).split()
    joined = b" ".join(found)
    if not any(k in joined for k in KEYWORDS):
        return Scan(len(found), [], [])
    ends: list[int] = []

    def word_at(at: int) -> int:
        if not ends:
            total = -1
            for word in found:
                total += len(word) + 1
                ends.append(total)
        return bisect_right(ends, at)

    base = []
    for phrase, label in BASE.items():
        at = joined.find(sought := phrase.encode())
        while at >= 0:
            after = joined[at + len(sought) : at + len(sought) + 1]
            if (not at or joined[at - 1] == 32) and after in (b"", b" "):
                base.append((label, word_at(at)))
            at = joined.find(sought, at + 1)
    hits = [
        (word_at(m.start()), word_at(m.end() - 1) + 1, priority, rule)
        for priority, rule in enumerate(rules())
        if rule.keyword in joined
        for m in rule.pattern.finditer(joined)
    ]
    kept, reach = [], -1
    for first, end, _, rule in sorted(hits, key=lambda h: (h[0], -h[1], h[2])):
        if end > reach:
            kept.append((first, end, rule))
            reach = end
    return Scan(len(found), base, kept)


def with_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what :func:`scan` finds, replacing columns of these names.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    of the base phrases; ``labels`` of base phrases and rules together;
    ``spans`` of the rules' detections; ``score``, the chance that at least one
    detection is right (0 without any).  A null text counts as empty.
    """

    @F.arrow_udf(FOUND)
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for value in texts_as_bytes(column):
            n_words, base, kept = scan(value)
            starts, wrong = [k for _, k in base], 0.0 if base else 1.0
            for *_, rule in kept:
                wrong *= 1 - rule.score
            rows.append(
                {
                    "n_words": n_words, "n_base": len(base), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": sorted({label for label, _ in base}), "labels": sorted({label for label, _ in base} | {r.label for *_, r in kept}),
                    "score": 1 - wrong, "spans": [{"label": r.label, "first": a, "end": b, "rule": r.name} for a, b, r in kept],
                }
            )
        return pa.array(rows, _FOUND)

    found = find(F.col(text))
    return df.withColumns({field.name: found[field.name] for field in _FOUND})


_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
     ("labels", pa.list_(pa.string())), ("score", pa.float64()),
     ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32()), ("end", pa.int32()), ("rule", pa.string())])))]
)
