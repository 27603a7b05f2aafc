"""Finding short license notices in texts, also where they are misspelt."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from softcluster.llm.scan import scan_texts
from softcluster.llm.words import IS_WORD, LOWER, Block

#: Phrases that name a license when their words stand one after the other.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as their licenses word them, in lower-case words, with the label that each stands for.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
#: One edit (a character changed, added or left out) is allowed for so many characters of a notice, and one in any.
CHARS_PER_EDIT = 25
#: Opening words of up to so many letters stand unchanged in a short notice: "bit license" is not "mit license".
FIXED_LETTERS = 3

SPACES = LOWER.copy()
SPACES[~IS_WORD] = 32
TO_WORDS = SPACES.tobytes()


@dataclass
class Notice:
    """A phrase to find with at most ``edits`` errors, and the seeds of which one must occur unchanged.

    ``short`` phrases keep a short first word and their last letter, as one edit
    there mostly makes another word or a plural.  ``named`` ones are also base
    phrases, so their exact places are listed already.
    """

    phrase: bytes
    label: str
    base: bool
    edits: int
    short: bool = False
    named: bool = False

    def __post_init__(self) -> None:
        words = self.phrase.split()
        self.edits = min(self.edits, len(words) - 1)
        cuts = [round(i * len(words) / (self.edits + 1)) for i in range(self.edits + 2)]
        self.seeds, at = [], 0
        for a, b in zip(cuts, cuts[1:]):
            piece = b" ".join(words[a:b])
            self.seeds.append((piece, at))
            at += len(piece) + 1
        head, body, tail = b"", self.phrase, b""
        if self.short:
            head = words[0] + b" " if len(words[0]) <= FIXED_LETTERS else b""
            body, tail = self.phrase[len(head) : -1], self.phrase[-1:]
        head, body, tail = (regex.escape(part) for part in (head, body, tail))
        self.pattern = regex.compile(rb"(?e)(?<= )%s(?:%s){e<=%d}%s(?= )" % (head, body, self.edits, tail), regex.ASCII)


def _places(text: bytes, notice: Notice) -> dict[int, tuple[int, int]]:
    """Where the notice stands in a text of single-spaced words: start to (end, errors)."""
    found: dict[int, tuple[int, int]] = {}
    length, slack = len(notice.phrase), notice.edits
    for seed, offset in notice.seeds:
        at = text.find(seed)
        while at >= 0:
            low = max(0, at - offset - slack - 1)
            match = notice.pattern.search(text, low, min(len(text), at - offset + length + slack + 1))
            if match:
                found[match.start()] = (match.end(), sum(match.fuzzy_counts))
            at = text.find(seed, at + 1)
    return found


def _scan(notices: list[Notice]):
    def rows(block: Block) -> tuple[None, list]:
        out = []
        raw, offsets = block.data.tobytes().translate(TO_WORDS), block.offsets.tolist()
        for a, b in zip(offsets, offsets[1:]):
            words = raw[a:b].split()
            text = b" " + b" ".join(words) + b" "
            base, labels, base_labels, spans, score = [], set(), set(), [], 0.0
            for notice in notices:
                for start, (end, errors) in _places(text, notice).items():
                    if notice.named and not errors:
                        continue
                    first = text.count(b" ", 0, start) - 1
                    last = first + text.count(b" ", start, end)
                    labels.add(notice.label)
                    score = max(score, 1 - errors / len(notice.phrase))
                    spans.append({"label": notice.label, "first_word": first, "last_word": last, "errors": errors})
                    if notice.base:
                        base.append(first)
                        base_labels.add(notice.label)
            out.append((len(words), len(base), min(base, default=None), max(base, default=None), sorted(base_labels), sorted(labels), score, spans))
        return None, [list(column) for column in zip(*out)]

    return rows


def find_license_notices(
    documents: DataFrame,
    base_phrases: dict[str, str] = BASE_PHRASES,
    notices: dict[str, str] = NOTICES,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """License notices in each of ``documents`` (doc_id, text).

    A notice of ``n`` characters may have ``n // chars_per_edit`` errors, and at
    least one.  It is
    split into one piece more than that, so at least one piece stands unchanged
    in every occurrence.  Places of such pieces are then verified by a regular
    expression with bounded errors.  ``base_phrases`` allow no errors in the base
    columns; misspelt ones count as notices.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_base`` (places
    of base phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, counted in words from 0, else null), ``base_labels`` and
    ``labels`` (sorted), ``score`` (1 for an exact notice, less with errors, 0
    for none) and ``notices`` (label, first and last word, errors of each).
    Null and empty texts have no words and no notices.
    """
    wanted = [Notice(p.encode(), label, True, 0) for p, label in base_phrases.items()]
    for phrase, label in (base_phrases | notices).items():
        edits = len(phrase) // chars_per_edit
        wanted.append(Notice(phrase.encode(), label, False, max(1, edits), short=edits < 1, named=phrase in base_phrases))
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
        "score double, notices array<struct<label:string,first_word:long,last_word:long,errors:int>>"
    )
    return scan_texts(documents, _scan(wanted), fields)
