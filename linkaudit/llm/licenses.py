"""Detect license notices and SPDX tags in documents and score how restrictive they are."""

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from linkaudit.llm.license_expressions import evaluate, parse_expression
from linkaudit.llm.texts import map_texts, normalize_ascii

# Lowercase notice phrases mapped to license labels. Base phrases are also reported separately.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = BASE_PHRASES | {
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    **dict.fromkeys(("cc0", "public-domain", "unlicense", "0bsd"), 0.05),
    **dict.fromkeys(("mit", "bsd", "isc", "zlib", "apache"), 0.2),
    "cc-by": 0.3,
    **dict.fromkeys(("lgpl", "mpl", "epl"), 0.5),
    **dict.fromkeys(("gpl", "gfdl", "cc-by-sa"), 0.6),
    "agpl": 0.7,
    **dict.fromkeys(("cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"), 0.9),
    **dict.fromkeys(("all-rights-reserved", "unknown", "malformed-tag"), 1.0),
}

_SPDX_TAG_PHRASE = "spdx license identifier"
_SPDX_TAG_PATTERN = re.compile(rb"spdx-license-identifier[ \t]*:", re.IGNORECASE)
_LICENSE_SCHEMA = (
    "n_words long, base_places array<long>, base_labels array<string>, labels array<string>, "
    "expressions array<string>, score double"
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan the full `text` of each row and return its `doc_id` with the detected licenses.

    A single Aho-Corasick pass over the `n_words` words finds `PHRASES` and SPDX tags, ignoring case
    and punctuation between words. `base_places` holds the zero-based word positions where base
    phrases start, and `base_labels` holds their labels. `expressions` holds the tag values, and
    `labels` the sorted labels of all phrases and tags. `score` is the highest score of any notice
    or evaluated expression (see `RESTRICTION_SCORES`), or 0 if there is none. Unknown licenses and
    malformed tags get their own labels and are treated as fully restrictive.

    Null or empty text has no words and no matches. Rows are scanned independently, regardless of
    their IDs, without a shuffle. Empty input returns no rows.
    """
    return map_texts(documents, scan_text, _LICENSE_SCHEMA)


def scan_text(text: bytes) -> tuple:
    normalized = normalize_ascii(text)
    words = normalized.split()
    matches = sorted(_find_phrases(words))
    has_tags = any(phrase == _SPDX_TAG_PHRASE for _, phrase in matches)
    offsets = (
        [word.start() for word in re.finditer(rb"[^ ]+", normalized)]
        if has_tags
        else None
    )
    labels = set()
    expressions = []
    score = 0.0
    tag_end = 0
    for position, phrase in matches:
        if has_tags and offsets[position] < tag_end:
            continue
        if phrase != _SPDX_TAG_PHRASE:
            labels.add(PHRASES[phrase])
            score = max(score, RESTRICTION_SCORES[PHRASES[phrase]])
        elif tag := _SPDX_TAG_PATTERN.match(text, offsets[position]):
            postfix, tag_end = parse_expression(text, tag.end())
            tag_score, licenses = evaluate(
                postfix or ["malformed-tag"], _get_restriction_score
            )
            expressions.append(text[tag.end() : tag_end].decode().strip())
            labels.update(map(license_family, licenses))
            score = max(score, tag_score)
    base_matches = [
        (pos, BASE_PHRASES[phrase]) for pos, phrase in matches if phrase in BASE_PHRASES
    ]
    positions = [pos for pos, _ in base_matches]
    base_labels = {label for _, label in base_matches}
    return (
        len(words),
        positions,
        sorted(base_labels),
        sorted(labels | base_labels),
        expressions,
        score,
    )


def license_family(identifier: str) -> str:
    """Return the family label of an SPDX identifier, e.g. `gpl` for `GPL-3.0-or-later`."""
    family = re.sub(r"-[0-9].*|\+$", "", identifier.lower())
    return family if family in RESTRICTION_SCORES else "unknown"


def _get_restriction_score(identifier: str) -> float:
    return RESTRICTION_SCORES[license_family(identifier)]


def _find_phrases(words: list[bytes]) -> Iterator[tuple[int, str]]:
    """Yield the starting word position and phrase of every match, including overlapping ones."""
    padded_text = f" {b' '.join(words).decode('latin-1')} "
    n_words = prev_end = 0
    for end, phrase in _build_automaton().iter(padded_text):
        n_words += padded_text.count(" ", prev_end, end)
        prev_end = end
        yield n_words - phrase.count(" ") - 1, phrase


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, _SPDX_TAG_PHRASE):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton
