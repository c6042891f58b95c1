"""Licence scan: a trained paragraph classifier whose findings are confirmed against licence notices.

Paragraphs are the single lines of a text and, as notices are often wrapped,
its joined neighbouring lines without comment marks.  A softmax regression over hashed word
uni- and bigrams tells licence families and ordinary text (``unknown``)
apart.  Its probabilities are calibrated on paragraphs kept out of training.
A family is reported only when one of its notices largely occurs in the
paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.llm.samples import bounded_sample
from junctura.llm.words import bounded_batches, mix, text_bytes, word_hashes

# Usual notices by licence family, as they appear at the end or head of works.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Licensed under the GPL, version 2 or later.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "Released into the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
# Sentences about rights that name no family; they teach the unknown class.
OTHER_NOTICES = [
    "All rights reserved.",
    "Copyright held by the authors.",
    "You need a license to drive a car.",
    "The licence fee is due every year.",
    "See the license terms of the vendor.",
    "Permission to enter the building is granted by the office.",
    "The general public may visit the foundation on Sunday.",
    "This work is free to read.",
    "Version 2.0 was released in spring.",
]
UNKNOWN = "unknown"
FAMILIES = [*sorted(NOTICES), UNKNOWN]
FIT_PARAGRAPHS = 4000  # ordinary paragraphs sampled for the fit; every paragraph is scanned
LEAST_CONTAINED = 0.6
_LONGEST = max(len(notice.split()) for notices in NOTICES.values() for notice in notices)
_before_text, _after_text = np.zeros(256, bool), np.zeros(256, bool)  # white space and comment marks at the ends of a line
_before_text[list(b" \t\r\v\f#/*;%!<>-|'")] = True
_after_text[list(b" \t\r\v\f#/*")] = True
_BUCKETS = 1 << 14


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed uni- and bigrams of each paragraph, and where each paragraph's start."""
    hashes, first = word_hashes(data, offsets)
    grams = np.empty(2 * len(hashes), np.int64)
    grams[::2] = hashes % np.uint64(_BUCKETS)
    before = np.append(np.uint64(0), hashes[:-1])
    before[first[:-1][np.diff(first) > 0]] = 0
    grams[1::2] = mix(before * np.uint64(3) + hashes) % np.uint64(_BUCKETS)
    return grams, 2 * first


def _line_sums(weights: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Summed weights per paragraph; zeros for one without words."""
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, weights.shape[1]), np.float32)
    if len(filled):
        out[filled] = np.add.reduceat(weights[grams], first[filled], axis=0)
    return out


def _margins(weights: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Class margins per paragraph; zeros for one without words."""
    return _line_sums(weights, grams, first) / np.sqrt(np.maximum(np.diff(first), 1))[:, None]


def _softmax(margins: np.ndarray) -> np.ndarray:
    shares = np.exp(margins - margins.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


@dataclass
class LicenceModel:
    """Weights per hashed n-gram and class, and the temperature that calibrates the probabilities."""

    weights: np.ndarray
    temperature: float


def _variants(notice: str, rng: np.random.Generator, n: int) -> list[str]:
    """The notice, and versions of it with a word lost or foreign words around it."""
    words = notice.split()
    out = [notice]
    for _ in range(n):
        own = list(words)
        if len(own) > 5 and rng.random() < 0.5:
            own.pop(int(rng.integers(len(own))))
        pad = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(int(rng.integers(0, 6)))]
        cut = int(rng.integers(len(pad) + 1))
        out.append(" ".join([*pad[:cut], *own, *pad[cut:]]))
    return out


def fit_licences(paragraphs: list[str], steps: int = 150) -> LicenceModel:
    """Learn from the notices and from ordinary ``paragraphs``; every fifth example only calibrates."""
    rng = np.random.default_rng(11)
    examples = [(v, k) for k, family in enumerate(FAMILIES[:-1]) for notice in NOTICES[family] for v in _variants(notice, rng, 40)]
    confirmed = [p for p in paragraphs if all(contained(p, f)[1] < LEAST_CONTAINED for f in NOTICES)]
    examples += [(v, len(FAMILIES) - 1) for notice in OTHER_NOTICES for v in _variants(notice, rng, 40)]
    examples += [(p, len(FAMILIES) - 1) for p in confirmed]
    examples = [examples[i] for i in rng.permutation(len(examples))]
    target = np.eye(len(FAMILIES), dtype=np.float32)[[k for _, k in examples]]
    kept_out = np.arange(len(examples)) % 5 == 0

    def part(chosen: np.ndarray):
        return _features(*text_bytes(pa.array([examples[i][0] for i in np.flatnonzero(chosen)]))), target[chosen]

    (grams, first), wanted = part(~kept_out)
    owner = np.repeat(np.arange(len(wanted)), np.diff(first))
    scale = 1 / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
    order = np.argsort(grams, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(grams[order]) > 0))
    used = grams[order][heads]
    weights, speed = np.zeros((_BUCKETS, len(FAMILIES)), np.float32), 0.0
    balance = (1 / wanted.sum(0))[wanted.argmax(1)][:, None] / len(FAMILIES)
    for _ in range(steps):
        error = (_softmax(_margins(weights, grams, first)) - wanted) * balance * scale
        slope = np.add.reduceat(error[owner[order]], heads, axis=0)
        speed = 0.9 * speed - 5.0 * (slope + 1e-5 * weights[used])
        weights[used] += speed
    (grams, first), wanted = part(kept_out)
    margins = _margins(weights, grams, first)
    losses = {t: -np.log(_softmax(margins / t)[wanted > 0] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    return LicenceModel(weights, float(min(losses, key=losses.get)))


def contained(paragraph: str, family: str) -> tuple[str, float]:
    """The family's notice that occurs most fully in the paragraph, and the share of its word pairs found there."""
    pairs = lambda text: set(zip(text.lower().split(), text.lower().split()[1:]))
    there = pairs(paragraph)
    return max(((n, len(pairs(n) & there) / len(pairs(n))) for n in NOTICES[family] if pairs(n)), key=lambda x: x[1])


def _without_marks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``data`` with blanks for the comment marks around the text of each line; lines begin at ``starts``."""
    place = np.arange(len(data))
    line = np.searchsorted(starts, place, "right")
    ends = data == 10
    out = data.copy()
    last = np.maximum.accumulate(np.where(_before_text[data] | ends, -1, place)) if len(data) else place
    out[_before_text[data] & (last < starts[line - 1])] = 32
    following = np.minimum.accumulate(np.where(_after_text[data] | ends, len(data), place)[::-1])[::-1] if len(data) else place
    out[_after_text[data] & (following >= np.append(starts, len(data))[line])] = 32
    return out


def _candidates(model: LicenceModel, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First line, number of lines and class probabilities of single and joined lines that may hold a notice.

    Lines are joined up to a blank one, the end of the text, or until those
    after the first hold as many words as the longest notice.
    """
    hashes, first = word_hashes(data, starts)
    sizes = np.diff(first)
    alone = _line_sums(model.weights, *_features(data, starts))
    # A joined line's first word forms a pair with the word before it, not with the start.
    joined, heads = alone.copy(), np.flatnonzero((sizes > 0) & (first[:-1] > 0))
    word = first[heads]
    pair = lambda before: model.weights[(mix(before * np.uint64(3) + hashes[word]) % np.uint64(_BUCKETS)).astype(np.int64)]
    joined[heads] += pair(hashes[word - 1]) - pair(np.zeros(len(word), np.uint64))
    text = np.searchsorted(offsets, starts[:-1], "right")
    i, k = np.flatnonzero(sizes), 1
    sums, words = alone[i], sizes[i]
    while len(i):
        for j in np.flatnonzero(sums.argmax(1) != len(FAMILIES) - 1):
            yield int(i[j]), k, _softmax(sums[j : j + 1] / np.sqrt(2 * words[j]) / model.temperature)[0]
        go = (i + k < len(sizes)) & (words - sizes[i] < _LONGEST)
        go[go] = (sizes[i[go] + k] > 0) & (text[i[go] + k] == text[i[go]])
        i = i[go]
        sums, words = sums[go] + joined[i + k], words[go] + sizes[i + k]
        k += 1


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence notices in ``documents``: doc_id, line (from 0), family, probability, notice and contained.

    One row per line that the classifier gives to a family and a notice of
    that family confirms.  A notice wrapped over several lines gives one row
    with its first line.  Null, empty and licence-free texts give no rows;
    repeated rows are scanned like others.
    """
    lines = bounded_sample(documents.select("doc_id", "text").filter("doc_id is not null"), "doc_id", FIT_PARAGRAPHS)
    sample = lines.select(F.element_at(F.split("text", "\n"), -1).alias("line")).filter("trim(line) <> ''").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(fit_licences(sample["line"].to_pylist()))
    names = ["doc_id", "line", "family", "probability", "notice", "contained"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 1, 4 << 20):
            data, offsets = text_bytes(batch.column(1))
            starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1, offsets[-1:]]))
            data = _without_marks(data, starts[:-1])
            found, rows, taken = [], [], set()
            for i, lines, chances in _candidates(shared.value, data, starts, offsets):
                paragraph, family = data[starts[i] : starts[i + lines]].tobytes().decode(), FAMILIES[chances.argmax()]
                if contained(paragraph, family)[1] >= LEAST_CONTAINED:
                    # Notices of related families share much of their wording; the fullest one names the family.
                    family = max([family, *NOTICES], key=lambda f: contained(paragraph, f)[1])
                    notice, share = contained(paragraph, family)
                    found.append((-share, lines, i, family, float(chances[FAMILIES.index(family)]), notice))
            for share, lines, i, *what in sorted(found):  # the fullest first, in as few lines as hold it
                if taken.isdisjoint(range(i, i + lines)):
                    taken.update(range(i, i + lines))
                    row = int(np.searchsorted(offsets, starts[i], "right")) - 1
                    rows.append((row, i - int(np.searchsorted(starts, offsets[row])), *what, -share))
            row, *columns = zip(*rows) if rows else [()] * 6
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.string(), pa.float64()]
            found = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *found], names)

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, line long, family string, probability double, notice string, contained double"
    )
