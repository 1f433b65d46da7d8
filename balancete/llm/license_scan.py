"""Finding licence notices by comparing stretches of text with licence templates.

Texts and templates are normalised (lower case, letters and digits only). A
stretch of text and a template are alike by the Dice coefficient over their
word bigrams: twice the common bigrams over the sum of both counts. Every line
is compared whole and sentence by sentence. A template can only reach the
threshold if its number of bigrams is within a fixed ratio of the stretch's;
templates are sorted by size, and the others are never compared.

Null and empty texts have no notices. A notice that occurs twice in a text is
reported at both places. Repeated rows are reported each for itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

THRESHOLD = 0.8

# Customary notices by which a text states its licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License v3.0."],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
_WORD = re.compile(r"[^\W_]+")
_LINE = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words of the normalised text."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:], strict=False))


class Templates:
    """Templates in order of size."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        rows = sorted(((len(b), name, b) for name, texts in templates.items() for b in map(bigrams, texts) if b),
                      key=lambda r: r[:2])
        self.sizes, self.rows = [r[0] for r in rows], rows
        self.hints = frozenset(pair for r in rows for pair in r[2])

    def best(self, own: frozenset) -> tuple[str, float] | None:
        """The template closest to a stretch of text with these bigrams, if it reaches the threshold."""
        if own.isdisjoint(self.hints):
            return None
        # 2 * min / (a + b) >= threshold bounds the sizes that can match.
        ratio = self.threshold / (2 - self.threshold)
        fits = self.rows[bisect_left(self.sizes, len(own) * ratio - 1e-9):bisect_right(self.sizes, len(own) / ratio + 1e-9)]
        score, name = max(((2 * len(own & b) / (n + len(own)), name) for n, name, b in fits), default=(0, ""))
        return (name, score) if score >= self.threshold else None


def notices(text: str, templates: Templates) -> list[tuple[str, int, int, float]]:
    """(licence, start, end, similarity) of every notice in a text."""
    found = []
    for line in _LINE.finditer(text):
        own = bigrams(line.group())
        if own.isdisjoint(templates.hints):
            continue
        if whole := templates.best(own):
            found.append((whole[0], line.start(), line.end(), whole[1]))
            continue
        for part in _SENTENCE.finditer(text, line.start(), line.end()):
            if one := templates.best(bigrams(part.group())):
                found.append((one[0], part.start(), part.end(), one[1]))
    return found


def scan(docs: DataFrame, id_col: str = "doc_id", templates: dict[str, list[str]] = TEMPLATES,
         threshold: float = THRESHOLD) -> DataFrame:
    """One row per notice: id, license, start, end (characters) and similarity."""
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, threshold)
        for batch in batches:
            rows = [(i, *n) for i, text in zip(batch.column(0), batch.column(1), strict=True) if text.is_valid
                    for n in notices(text.as_py(), known)]
            if rows:
                names = ["id", "license", "start", "end", "similarity"]
                types = [batch.schema.field(0).type, pa.string(), pa.int32(), pa.int32(), pa.float64()]
                values = [[r[0].as_py() for r in rows], *[[r[i] for r in rows] for i in range(1, 5)]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=names)

    found = docs.select(id_col, "text").mapInArrow(
        find, f"id {kind}, license string, start int, end int, similarity double")
    return found.withColumnRenamed("id", id_col)
