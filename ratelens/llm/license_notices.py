"""Licence notices in texts, also misspelt or slightly reworded ones.

A notice of length n may differ from its wording by k edits. Cut into k + 1
parts, at least one part must then appear unchanged (the pigeonhole rule), so a
plain search for the parts finds every place worth a look. There the ``regex``
library's bounded-error matching verifies the notice and gives its span. The
licence's own name must be right, as another name is another licence. Notices
often stand in comments, so line breaks and comment marks count as one space.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ratelens.llm.texts import map_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

#: Phrases whose words must stand next to each other, exactly.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices searched with errors, in lower case: label, and the name that must stand there exactly.
NOTICES = {
    "licensed under the apache license": ("apache", "apache"),
    "released under the mit license": ("mit", "mit"),
    "released under the bsd license": ("bsd", "bsd"),
    "permission is hereby granted, free of charge": ("mit", ""),
    "redistribution and use in source and binary forms": ("bsd", ""),
    "subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "licensed under the gnu general public license": ("gpl", "general"),
    "gnu lesser general public license": ("lgpl", "lesser"),
    "licensed under a creative commons attribution": ("cc-by", "attribution"),
    "licensed under cc by-nc": ("cc-by-nc", "by-nc"),
    "released into the public domain": ("public-domain", "public domain"),
    "all rights reserved": ("reserved", ""),
}
#: White space other than one plain space, with the comment marks that stand alone in it.
GAP = re.compile(r"(?:\s\s++|[^\S ]| (?=[#*;%!>/-]++\s))(?:[#*;%!>/-]++\s++)*+")
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10


def edits_allowed(notice: str) -> int:
    return len(notice) // CHARACTERS_PER_EDIT


def seeds(notice: str) -> list[tuple[int, str]]:
    """The notice in one part more than it may have edits, with each part's place."""
    parts = edits_allowed(notice) + 1
    cuts = [round(i * len(notice) / parts) for i in range(parts + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def phrase_pattern(phrase: str) -> re.Pattern:
    between, word = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
    return re.compile(f"(?<!{word})" + f"{between}+".join(phrase.split()) + f"(?!{word})")


PHRASE_PATTERNS = {phrase: phrase_pattern(phrase) for phrase in PHRASES}
NAME_PATTERNS = {name: re.compile(rf"(?<![a-z]){re.escape(name)}(?![a-z])" if name else "") for _, name in NOTICES.values()}
NOTICE_PATTERNS = {
    notice: regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits_allowed(notice)}}}") for notice in NOTICES
}


def with_single_spaces(text: str) -> tuple[str, list[int], list[int]]:
    """The text with every gap as one space; the places of these spaces, and what was cut up to each."""
    parts, places, cut, at, gone = [], [], [], 0, 0
    for gap in GAP.finditer(text):
        parts.append(text[at : gap.start()])
        at = gap.end()
        places.append(gap.start() - gone)
        gone += at - gap.start() - 1
        cut.append(gone)
    return " ".join([*parts, text[at:]]), places, cut


def find_notices(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, label, similarity) of the notices in a lower-case text, in order.

    For each notice, matches do not overlap. Similarity is one less the edits
    per character of the notice.
    """
    found = []
    text, places_cut, cut = with_single_spaces(text)

    def original(at: int) -> int:
        gap = bisect_left(places_cut, at)
        return at + (cut[gap - 1] if gap else 0)

    for notice, (label, name) in NOTICES.items():
        spare = edits_allowed(notice)
        places = set()
        for offset, part in seeds(notice):
            at = text.find(part)
            while at >= 0:
                places.add(at - offset)
                at = text.find(part, at + 1)
        end = 0
        for place in sorted(places):
            start = max(end, place - spare)
            if place + len(notice) <= end:
                continue
            match = NOTICE_PATTERNS[notice].search(text, start, place + len(notice) + spare)
            if match and NAME_PATTERNS[name].search(match[0]):
                end = match.end()
                similarity = 1 - sum(match.fuzzy_counts) / len(notice)
                found.append((original(match.start()), original(end - 1) + 1, label, similarity))
    return sorted(found)


def scan(text: str | None) -> dict[str, object]:
    text = (text or "").translate(UPPER_TO_LOWER) if text and not text.islower() else text or ""
    phrases = [
        (match.start(), label) for phrase, label in PHRASES.items() for match in PHRASE_PATTERNS[phrase].finditer(text)
    ]
    notices = find_notices(text)
    word_of = lambda at: len(WORD.findall(text, 0, at))
    labels = {label for _, label in phrases}
    return {
        "n_words": len(WORD.findall(text)),
        "n_phrases": len(phrases),
        "first_word": word_of(min(phrases)[0]) if phrases else None,
        "last_word": word_of(max(phrases)[0]) if phrases else None,
        "phrase_labels": sorted(labels),
        "labels": sorted(labels | {label for _, _, label, _ in notices}),
        "starts": [start for start, _, _, _ in notices],
        "ends": [end for _, end, _, _ in notices],
        "score": 1.0 if phrases else max((similarity for *_, similarity in notices), default=0.0),
    }


FIELDS = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
    "labels array<string>, starts array<long>, ends array<long>, score double"
)
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}


def scan_notices(documents: DataFrame, text_column: str = "text", key_column: str = "doc_id") -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_phrases`` counts the exact phrases, ``first_word`` and ``last_word`` are
    the places of the first and last (words from 0; null without one), and
    ``starts`` and ``ends`` are the character spans of the notices. ``score`` is
    the similarity of the closest notice, 1 for an exact phrase and 0 for none.
    A null text counts as empty.
    """
    types = dict(field.strip().split(" ") for field in FIELDS.split(", "))

    def run(chunks: Iterator[list[str | None]]) -> Iterable[dict[str, object]]:
        for texts in chunks:
            rows = [scan(text) for text in texts]
            yield {name: pa.array([row[name] for row in rows], ARROW_TYPES[kind]) for name, kind in types.items()}

    return map_texts(documents, text_column, FIELDS, run, key_column)
