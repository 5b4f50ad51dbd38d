"""Find short license notices in documents, tolerating a few typing errors.

A notice of length L that occurs with at most k edits, cut into k + 1 pieces, has one piece
that occurs unchanged. An Aho-Corasick automaton finds all pieces in one pass over the words
of a text; only around those places does a regular expression with a bounded number of errors
look for the whole notice and report its span.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.llm.common import read_documents, utf8


@dataclass(frozen=True)
class Notice:
    """A notice as lower-case words joined by single spaces, and the edits it tolerates.

    ``name`` is a word so short that an edit makes another word of it: it must stand as it is.
    """

    label: str
    phrase: str
    edits: int
    name: str | None = None


# Phrases whose exact occurrences decide the base labels.
BASE_NOTICES = (
    Notice("gpl", "gnu general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1, name="mit"),
)

# Further notices, found by the same search.
MORE_NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("bsd", "bsd 3 clause license", 1, name="bsd"),
    Notice("bsd", "bsd 2 clause license", 1, name="bsd"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 7),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("mpl", "mozilla public license", 2),
    Notice("unlicense", "free and unencumbered software released into the public domain", 5),
)

# Bytes that end a word (ASCII except letters and digits) become spaces; A-Z become a-z.
_FOLD = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower()
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_FOUND = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        ("edits", pa.int32()),
        ("first_word", pa.int64()),
        ("n_words", pa.int32()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_RESULT = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(_FOUND))])
_RESULT_DDL = (
    "n_words long, notices array<struct<label string, phrase string, edits int, "
    "first_word long, n_words int, start long, end long>>"
)


@lru_cache(maxsize=8)
def _search(notices: tuple[Notice, ...]):
    """The automaton over all pieces, and the bounded-error pattern of each notice."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        cuts = [len(notice.phrase) * j // (notice.edits + 1) for j in range(notice.edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(notice.phrase[a:b], []).append((i, a))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    patterns = [
        regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.edits}}}(?= )")
        for n in notices
    ]
    return automaton, patterns


def _spans(words: str, notices: tuple[Notice, ...]) -> list[tuple[int, int, int, int]]:
    """(start, end, notice, edits) in ``words``, the text's words between single spaces."""
    automaton, patterns = _search(notices)
    found: dict[tuple[int, int, int], int] = {}
    for last, (length, places) in automaton.iter(words):
        for i, offset in places:
            start, notice = last + 1 - length - offset, notices[i]
            end = start + len(notice.phrase)
            if (i, start, end) in found:
                continue
            if start > 0 and words[start - 1 : end + 1] == f" {notice.phrase} ":
                found[i, start, end] = 0
            elif notice.edits:
                k = notice.edits
                match = patterns[i].search(words, max(0, start - k - 1), end + k + 1)
                whole = match and not match[0].startswith(" ") and not match[0].endswith(" ")
                if whole and (notice.name is None or notice.name in match[0].split(" ")):
                    found[i, match.start(), match.end()] = sum(match.fuzzy_counts)
    kept, reach = [], {}
    for (i, start, end), edits in sorted(found.items(), key=lambda x: (x[0][0], x[1] > 0, x[0][1])):
        # An inexact place that overlaps an exact or earlier one of its notice is the same place.
        if edits and any(a < end and start < b for a, b in reach.get(i, {}).get(start // 256, ())):
            continue
        kept.append((start, end, i, edits))
        for block in range(start // 256 - 1, end // 256 + 2):
            reach.setdefault(i, {}).setdefault(block, []).append((start, end))
    return sorted(kept)


def find_notices(text: bytes, notices: tuple[Notice, ...]) -> dict:
    """Number of words of a text, and each notice in it with its edits and span."""
    folded = text.translate(_FOLD).split(b" ")
    folded = [w for w in folded if w]
    words = f" {b' '.join(folded).decode('utf-8', 'replace')} "
    spans = _spans(words, notices)
    found = []
    if spans:
        places = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
        word = at = 0
        for start, end, i, edits in spans:
            word, at = word + words.count(" ", at, start), start
            n = words.count(" ", start, end) + 1
            found.append(
                {
                    "label": notices[i].label,
                    "phrase": notices[i].phrase,
                    "edits": edits,
                    "first_word": word - 1,
                    "n_words": n,
                    "start": places[word - 1][0],
                    "end": places[word + n - 2][1],
                }
            )
    return {"n_words": len(folded), "notices": found}


def license_notices(text: str | Column, notices: Sequence[Notice] = BASE_NOTICES + MORE_NOTICES) -> Column:
    """Struct column ``n_words`` and ``notices`` (label, phrase, edits, word and character span).

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in
    lower case. A notice starts and ends at word bounds. ``start`` and ``end`` are code points
    of the original text. NULL and empty texts have no words and no notices.
    """
    wanted = tuple(notices)

    @F.arrow_udf(_RESULT_DDL)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array((find_notices(t.as_py(), wanted) for t in texts), _RESULT)

    return search(utf8(text))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Labels and places of license notices per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of exact occurrences of
    the base phrases; ``labels`` adds what the search finds beyond them, ``score`` is the
    likeness of the best match (0 without one). One row per input row, repeated ones included;
    a document without notices has NULL places and empty labels.
    """
    phrases = [n.phrase for n in BASE_NOTICES]
    found = docs.select("doc_id", license_notices("text").alias("found")).select("doc_id", "found.*")
    base = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(phrases))
    starts = F.transform("base", lambda n: n["first_word"])
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda n: n["label"]))), ",")
    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        "notices",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_documents(spark, data_dir))
