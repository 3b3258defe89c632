"""License and copyright notices in documents, found by ordered signature rules.

Rules are regular expressions over a text's words joined by single spaces.
Each rule has keywords, one for each of its alternatives, and runs only on texts
that have one of them; most texts have none and are never joined.  Where detections overlap, one that lies within
another of the same or higher priority is suppressed, so "Apache License 2.0"
is reported and the "Apache License" inside it is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import map_texts, text_blocks, word_hashes
from contrail.sources.storage import input_table

# Phrases whose places are always counted, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License families: label, names as regular expressions over words, keywords, versions.
# Every text that an expression matches has one of its keywords as a whole word.
FAMILIES = (
    ("apache", r"apache(?: software)?", "apache", ("1.0", "1.1", "2.0")),
    ("agpl", r"(?:gnu )?(?:affero general public|agpl)", "affero agpl", ("1.0", "3.0")),
    ("agpl", r"agpl", "agpl", ("1.0", "3.0")),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public", "general", ("2.0", "2.1", "3.0")),
    ("lgpl", r"lgpl", "lgpl", ("2.0", "2.1", "3.0")),
    ("gpl", r"(?:gnu )?general public", "general", ("1.0", "2.0", "3.0")),
    ("gpl", r"(?:gnu )?gpl", "gpl", ("1.0", "2.0", "3.0")),
    ("gfdl", r"(?:gnu )?free documentation", "documentation", ("1.1", "1.2", "1.3")),
    ("mpl", r"(?:mozilla public|mpl)", "mozilla mpl", ("1.0", "1.1", "2.0")),
    ("mpl", r"mpl", "mpl", ("1.0", "1.1", "2.0")),
    ("epl", r"eclipse public", "eclipse", ("1.0", "2.0")),
    ("cddl", r"common development and distribution", "distribution", ("1.0", "1.1")),
    ("eupl", r"european union public", "european", ("1.0", "1.1", "1.2")),
    ("osl", r"open software", "software", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", r"academic free", "academic", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", r"artistic", "artistic", ("1.0", "2.0")),
    ("bsl", r"boost software", "boost", ("1.0",)),
    ("busl", r"business source", "business", ("1.1",)),
    ("odbl", r"open (?:data commons open )?database", "database", ("1.0",)),
    ("psf", r"python software foundation", "python", ("2",)),
    ("php", r"php", "php", ("3.0", "3.01")),
    ("zpl", r"zope public", "zope", ("1.1", "2.0", "2.1")),
    ("ofl", r"(?:sil )?open font", "font", ("1.0", "1.1")),
    ("mit", r"(?:mit|expat|x11)", "mit expat x11", ()),
    ("bsd-2-clause", r"(?:simplified bsd|freebsd|bsd 2 clause)", "bsd freebsd", ()),
    ("bsd-3-clause", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)", "bsd", ()),
    ("bsd", r"bsd", "bsd", ()),
    ("isc", r"isc", "isc", ()),
    ("zlib", r"zlib", "zlib", ()),
)

# Creative Commons terms: label, words of the long name.
CC_TERMS = (
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("by-nc", "attribution non ?commercial"),
    ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
)
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Notices that name no license family: label, expression, keywords.
NOTICES = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "granted"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("cc0", r"(?:cc0|creative commons zero)(?: 1 0)?", "cc0 commons"),
    ("cc0", r"no rights reserved", "reserved"),
    ("public-domain", r"(?:in|into|to) the public domain", "domain"),
    ("reserved", r"(?:some|all) rights (?:are )?reserved", "reserved"),
    ("reserved", r"(?:tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)", "réservés vorbehalten reservados"),
    ("reserved", r"alle rechte vorbehalten", "vorbehalten"),
    ("reserved", r"todos los derechos reservados", "reservados"),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d", "copyright"),
    ("proprietary", r"proprietary and confidential", "proprietary"),
    ("proprietary", r"may not be (?:copied|reproduced|distributed)", "copied reproduced distributed"),
)

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TAGGED, _VERSIONED, _NAMED, _NOTICE = 4, 3, 2, 1
_CONFIDENCE = {_TAGGED: 0.99, _VERSIONED: 0.95, _NAMED: 0.8, _NOTICE: 0.6}


class Rule(NamedTuple):
    """A detection rule; ``pattern`` runs over words joined by spaces."""

    label: str
    pattern: re.Pattern[bytes]
    keywords: tuple[bytes, ...]
    priority: int


def _rule(label: str, expression: str, keywords: str, priority: int) -> Rule:
    return Rule(label, re.compile(b" (?:" + expression.encode() + b")(?= )"), tuple(keywords.encode().split()), priority)


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in order: families in each version, Creative Commons terms, notices."""
    out = []
    for label, name, keyword, versions in FAMILIES:
        for version in versions:
            number = re.sub(r"\\? 0$", "(?: 0)?", version.replace(".", " "))
            tail = f"(?: public)? licen[cs]e(?: version| v)? v?{number}"
            out.append(_rule(f"{label}-{version}", f"(?:the )?{name}(?:{tail}| (?:version |v)?{number})", keyword, _VERSIONED))
            out.append(_rule(f"{label}-{version}", f"spdx license identifier {name} {number}(?: only| or later)?", keyword, _TAGGED))
        out.append(_rule(label, f"(?:the )?{name} licen[cs]ed?", keyword, _NAMED))
        out.append(_rule(label, f"licen[cs]ed under (?:the )?(?:terms of the )?{name}", keyword, _NAMED))
    for term, words in CC_TERMS:
        short = term.replace("-", " ")
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            out.append(_rule(f"cc-{term}-{version}", f"cc {short} {number}", "cc", _VERSIONED))
            out.append(_rule(f"cc-{term}-{version}", f"licenses {short} {number}", "creativecommons", _VERSIONED))
            out.append(_rule(f"cc-{term}-{version}", f"creative commons {words} {number}", "commons", _VERSIONED))
        out.append(_rule(f"cc-{term}", f"cc {short}", "cc", _NAMED))
        out.append(_rule(f"cc-{term}", f"creative commons {words}", "commons", _NAMED))
    return (*out, *(_rule(*notice, _NOTICE) for notice in NOTICES))


def _hashes(text: bytes) -> np.ndarray:
    return word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]


def detections(words: list[bytes], known: list[Rule]) -> list[tuple[int, int, str, int]]:
    """``(first word, end, label, priority)`` of the detections that no other one suppresses."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for order, rule in enumerate(known):
        for m in rule.pattern.finditer(joined):
            found.append((m.start(), -m.end(), -rule.priority, order))
    found.sort()
    reach = [-1] * (_TAGGED + 2)  # furthest end so far of detections with at least each priority
    kept = []
    for start, end, priority, order in found:
        if -end > reach[-priority]:
            kept.append((start, -end, known[order].label, -priority))
            for p in range(1 - priority):
                reach[p] = max(reach[p], -end)
    starts = np.cumsum(np.frombuffer(joined, np.uint8) == 0x20) - 1 if kept else ()
    return [(int(starts[a]), int(starts[b]), label, priority) for a, b, label, priority in kept]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every document.

    ``id``; ``n_words``; the phrases of ``PHRASES``: number of places, first and last
    starting word (from 0), labels; ``labels`` with those of the rules too;
    ``score``, the chance that a notice is there if detections err independently;
    ``detections`` with first word, end, label and priority.  Labels are
    distinct, sorted and joined by commas.  A null text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(_hashes(p.encode()), label) for p, label in PHRASES.items()]
        by_keyword: dict[int, list[int]] = {}
        for i, rule in enumerate(rules()):
            for keyword in rule.keywords:
                by_keyword.setdefault(int(_hashes(keyword)[0]), []).append(i)
        keywords = np.array(sorted(by_keyword), np.uint64)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                words, begins = word_hashes(data, offsets)
                n = len(offsets) - 1
                places: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in phrases:
                    at = np.flatnonzero(words == phrase[0])
                    for j, word in enumerate(phrase[1:], 1):
                        at = at[at + j < len(words)]
                        at = at[words[at + j] == word]
                    text = np.searchsorted(begins, at, "right") - 1
                    whole = at + len(phrase) <= begins[text + 1]
                    for t, a in zip(text[whole].tolist(), at[whole].tolist(), strict=True):
                        places.setdefault(t, []).append((a - int(begins[t]), label))
                hits = np.flatnonzero(keywords[np.minimum(np.searchsorted(keywords, words), len(keywords) - 1)] == words)
                present: dict[int, set[int]] = {}
                for t, word in zip((np.searchsorted(begins, hits, "right") - 1).tolist(), words[hits].tolist(), strict=True):
                    present.setdefault(t, set()).add(word)
                rows = []
                for t in range(n):
                    base, found = places.get(t, []), []
                    if t in present:
                        chosen = [rules()[i] for i in sorted({i for word in present[t] for i in by_keyword[word]})]
                        text = data[offsets[t] : offsets[t + 1]].tobytes().lower()
                        found = detections(_WORD.findall(text), chosen)
                    at, own = [a for a, _ in base], {label for _, label in base}
                    doubt = float(np.prod([1 - _CONFIDENCE[p] for *_, p in found] + [1 - _CONFIDENCE[_NOTICE]] * bool(base)))
                    rows.append(
                        (
                            int(begins[t + 1] - begins[t]), len(base), min(at, default=None), max(at, default=None),
                            ",".join(sorted(own)), ",".join(sorted(own | {d[2] for d in found})), 1 - doubt,
                            [dict(zip(("first", "end", "label", "priority"), d, strict=True)) for d in found],
                        )
                    )
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), _SPANS)
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *columns], names=_COLUMNS)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_texts(
        rows,
        scan,
        "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<first: int, end: int, label: string, priority: int>>",
    )


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("priority", pa.int32())]))
_COLUMNS = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_notices(input_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
