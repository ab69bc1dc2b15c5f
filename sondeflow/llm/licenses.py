"""Licence notices in documents, by Dice coefficient over word bigrams.

Every line, paragraph, sentence and whole text is normalised to lower-case words
and compared with licence templates, and a window as long as each template slides
through every paragraph, so a notice is also found inside running text.

The coefficient can reach the threshold only if most bigrams of the template
occur.  So of any choice of slightly more bigrams than may be absent, one
must occur: texts without any of these *anchors* are done after one pass over
their words.  In the others, sizes and counts of shared bigrams rule out most
comparisons.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import tables_path

THRESHOLD = 0.8
WORD = re.compile(r"[^\W_]+")
PARAGRAPH_END, LINE_END, SENTENCE_END = re.compile(r"\n[ \t\r]*\n"), re.compile(r"\n"), re.compile(r"(?<=[.!?:;])\s+")
#: Characters of text whose matches are compared with each other.
CELL = 256
SCHEMA = "doc_id long, license string, dice double, passage string, licenses array<string>"

#: Reserves what no licence grants, so it stands beside the notices of many licences.
RESERVED = "All-Rights-Reserved"
#: Wording that identifies a licence, by SPDX identifier: short notices and the granting paragraphs of full texts.
TEMPLATES = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    RESERVED: (
        "All rights reserved.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
        "License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}


def bigrams(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:]))


def dice(a: frozenset, b: frozenset) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def _pieces(text: str, start: int, end: int, gap: re.Pattern) -> list[tuple[int, int]]:
    cuts = [start, *(at for found in gap.finditer(text, start, end) for at in found.span()), end]
    return list(zip(cuts[::2], cuts[1::2]))


def passages(text: str, paragraphs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end of every line, paragraph and sentence, and of the whole text, shortest first."""
    blocks = {(0, len(text)), *paragraphs}
    for paragraph in paragraphs:
        blocks.update(_pieces(text, *paragraph, LINE_END))
    blocks = blocks.union(*(_pieces(text, *block, SENTENCE_END) for block in blocks))
    return sorted(blocks, key=lambda block: (block[1] - block[0], block))


class Template(NamedTuple):
    name: str
    grams: frozenset
    #: Bigrams of a window as long as the template, repeated ones included.
    width: int
    #: Bigrams that any match shares with the template at least.
    shared: int
    anchors: frozenset


def _template(name: str, text: str, threshold: float) -> Template:
    words = WORD.findall(text.lower())
    grams = bigrams(words)
    fewest = math.ceil(len(grams) * threshold / (2 - threshold) - 1e-9)
    shared = max(1, math.ceil(threshold * (fewest + len(grams)) / 2 - 1e-9))
    # Long words are rare, so few other texts have these bigrams.
    rare = sorted(grams, key=lambda pair: (-len(pair[0]) - len(pair[1]), pair))
    return Template(name, grams, len(words) - 1, shared, frozenset(rare[:len(grams) - shared + 1]))


def _windows(pairs: list[tuple[str, str]], template: Template) -> Iterator[tuple[int, frozenset]]:
    """Start and bigrams of the template-long windows that may share enough with the template."""
    sums = [0, *accumulate(pair in template.grams for pair in pairs)]
    for start in range(len(pairs) - template.width + 1):
        if sums[start + template.width] - sums[start] >= template.shared:
            yield start, frozenset(pairs[start:start + template.width])


def _distinct(matches: list[tuple[float, int, int, str]]) -> Iterator[tuple[float, int, int, str]]:
    """Best matches first, without those that lie mostly inside a better one.

    Licences differ in few words, so a notice also resembles the neighbours of its licence.
    """
    taken = defaultdict(list)
    for score, start, end, name in sorted(matches, key=lambda match: -match[0]):
        cells = range(start // CELL, end // CELL + 1)
        if not any((better > score or other == name) and 2 * (min(end, b) - max(start, a)) > end - start
                   for cell in cells for better, a, b, other in taken[cell]):
            for cell in cells:
                taken[cell].append((score, start, end, name))
            yield score, start, end, name


def _scan(templates: dict[str, tuple[str, ...]], threshold: float):
    known = sorted((_template(name, text, threshold) for name, texts in templates.items() for text in texts),
                   key=lambda t: (len(t.grams), t.name))
    sizes = [len(t.grams) for t in known]
    anchors = frozenset().union(*(t.anchors for t in known))
    low = threshold / (2 - threshold)

    def matches(text: str) -> Iterator[tuple[float, int, int, str]]:
        words = [w.lower() for w in WORD.findall(text)]
        present = anchors.intersection(zip(words, words[1:]))
        if not present:
            return
        near = [t for t in known if not present.isdisjoint(t.anchors)]
        paragraphs = _pieces(text, 0, len(text), PARAGRAPH_END)
        for start, end in passages(text, paragraphs):
            words = WORD.findall(text, start, end)
            grams = bigrams([w.lower() for w in words])
            if not present.isdisjoint(grams):
                for t in known[bisect_left(sizes, low * len(grams)):bisect_right(sizes, len(grams) / low)]:
                    if (score := dice(grams, t.grams)) >= threshold:
                        yield score, start, end, t.name
        for start, end in paragraphs:
            places = list(WORD.finditer(text, start, end))
            words = [place[0].lower() for place in places]
            pairs = list(zip(words, words[1:]))
            found = present.intersection(pairs)
            for t in near:
                if not found.isdisjoint(t.anchors):
                    for at, grams in _windows(pairs, t):
                        if (score := dice(grams, t.grams)) >= threshold:
                            yield score, places[at].start(), places[at + t.width].end(), t.name

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                found = {}
                for score, start, end, name in _distinct(list(matches(text))):
                    found.setdefault(name, (score, text[start:end]))
                best = min(found, key=lambda name: (name == RESERVED, -found[name][0], name)) if found else None
                rows.append((doc_id, best, *(found[best] if found else (0.0, None)), sorted(found)))
            types = pa.int64(), pa.string(), pa.float64(), pa.string(), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else
                                             [pa.array([], t) for t in types],
                                             ["doc_id", "license", "dice", "passage", "licenses"])

    return scan


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence each document names.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, license, dice, passage, licenses``, one row per input row:
    the closest template's licence with its coefficient and the passage that
    matched, and all licences found.  A passage that resembles several licences
    counts for the closest.  Without a match, null text included,
    ``license`` and ``passage`` are null and ``dice`` is 0.  Of equally close
    licences the alphabetically first is taken, and a reservation of all rights
    only where no licence is named.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scan(templates, threshold), SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in the ``documents`` table."""
    return scan_licenses(spark.read.parquet(tables_path(tables_dir, "documents")))
