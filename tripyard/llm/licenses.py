"""Find licences, their headers and notices by comparing passages with templates.

Passages are the lines of a text, its paragraphs (lines up to a blank one) and, for
each template, every run of as many words as the template has, wherever it stands.
Words are lower-cased letters and digits, and a passage is alike to a template
when Dice's coefficient of their sets of word pairs reaches THRESHOLD. Since the
coefficient can't exceed what the two sizes allow, a passage is compared only
with templates of similar size, and most lines with none; runs are compared only
where enough of a template's word pairs stand close together. Notices of a
licence's versions differ in few words: all may be listed, the closest is meant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import ALPHANUMERIC, blocks, ngrams, row_and_text, text_bytes, words

THRESHOLD = 0.8

#: Cells of the table in which runs of words are compared at once.
_CELLS = 1 << 20

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: Notices, headers and telling passages of the licences themselves, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (  # the disclaimer follows the second clause only where there is no third
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
        "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS "
        "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    (
        "GPL-2.0",
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU General Public License is intended "
        "to guarantee your freedom to share and change free software--to make sure the software is free for all its users.",
    ),
    (
        "GPL-3.0",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most software and other practical "
        "works are designed to take away your freedom to share and change the works.",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, "
        "supplemented by the additional permissions listed below.",
    ),
    (
        "AGPL-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation "
        "with the community in the case of network server software.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.'),
    (
        "Apache-2.0",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.',
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute "
        "this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
]


def _pair_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, word pair) without repeats, and the number of different pairs of each passage."""
    pairs, bounds = ngrams(*words(data, offsets, ALPHANUMERIC), 2)
    owner = np.repeat(np.arange(offsets.size - 1), np.diff(bounds))
    order = np.lexsort((pairs, owner))
    owner, pairs = owner[order], pairs[order]
    fresh = np.r_[True, (owner[1:] != owner[:-1]) | (pairs[1:] != pairs[:-1])][: owner.size]
    return owner[fresh], pairs[fresh], np.bincount(owner[fresh], minlength=offsets.size - 1)


def _runs(data: np.ndarray, offsets: np.ndarray, templates: list[tuple[str, str]], threshold: float) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
    """(texts, licence, coefficients) of the runs of words that are alike to a template of as many words."""
    pairs, bounds = ngrams(*words(data, offsets, ALPHANUMERIC), 2)
    of_templates = [ngrams(*words(*text_bytes(pa.array([t])), ALPHANUMERIC), 2)[0] for _, t in templates]
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *of_templates]))
    place = np.minimum(np.searchsorted(known, pairs), known.size - 1)
    hits = np.flatnonzero(known[place] == pairs)
    for (name, _), template in zip(templates, of_templates):
        own, width = np.unique(template), template.size
        is_own = np.zeros(known.size, bool)
        is_own[np.searchsorted(known, own)] = True
        found = hits[is_own[place[hits]]]
        least = max(1, int(np.ceil(threshold * own.size / (2 - threshold) - 1e-9)))  # pairs in common, if the run had no others
        if found.size < least:
            continue
        first, last = found[: found.size - least + 1], found[least - 1 :]
        text = np.searchsorted(bounds, first, "right") - 1
        near = (last - first < width) & (last < bounds[text + 1])
        if not near.any():
            continue
        opened = np.bincount(np.maximum(last - width + 1, bounds[text])[near], minlength=pairs.size + 1)
        starts = np.flatnonzero(np.cumsum(opened - np.bincount(first[near] + 1, minlength=pairs.size + 1)))
        for k in range(0, starts.size, max(1, _CELLS // width)):
            some = starts[k : k + max(1, _CELLS // width)]
            text = np.searchsorted(bounds, some, "right") - 1
            cells = np.minimum(some[:, None] + np.arange(width), bounds[text + 1][:, None] - 1)
            run = np.sort(pairs[cells], axis=1)
            fresh = np.c_[np.ones(some.size, bool), run[:, 1:] != run[:, :-1]]
            common = (fresh & (own[np.minimum(np.searchsorted(own, run), own.size - 1)] == run)).sum(axis=1)
            dice = 2 * common / (fresh.sum(axis=1) + own.size)
            yield text[dice >= threshold], name, dice[dice >= threshold]


def notices(data: np.ndarray, offsets: np.ndarray, templates: list[tuple[str, str]], threshold: float) -> list[tuple[int, str, float]]:
    """(text, licence, best coefficient) of every licence that a text's passages name."""
    ends = np.flatnonzero(data[offsets[0] : offsets[-1]] == 10) + offsets[0] + 1
    blank = ends[1:][np.diff(ends) == 1]
    best: dict[tuple[int, str], float] = {}
    for cuts in (ends, blank):
        passages = np.union1d(offsets, cuts)
        owner, pairs, sizes = _pair_sets(data, passages)
        text_of = np.searchsorted(offsets, passages[:-1], "right") - 1
        for name, template in templates:
            own = np.unique(_pair_sets(*text_bytes(pa.array([template])))[1])
            fits = 2 * np.minimum(sizes, own.size) >= threshold * (sizes + own.size)
            near = fits[owner]
            common = np.bincount(owner[near], np.isin(pairs[near], own), minlength=sizes.size)
            dice = 2 * common / np.maximum(sizes + own.size, 1)
            for k in np.flatnonzero(fits & (dice >= threshold)):
                key = int(text_of[k]), name
                best[key] = max(best.get(key, 0.0), float(dice[k]))
    for texts, name, dice in _runs(data, offsets, templates, threshold):
        for text, value in zip(texts.tolist(), dice.tolist()):
            best[text, name] = max(best.get((text, name), 0.0), value)
    return [(text, name, dice) for (text, name), dice in sorted(best.items())]


def scan(docs: DataFrame, carried: list[str], templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licences that each text names.

    ``docs`` needs a column text. Returns one row per document: row (a struct of
    the ``carried`` columns) and licenses, an array of license and dice by name.
    Null and empty texts name none; repeated rows keep their own."""
    docs = row_and_text(docs, carried)
    schema = docs.select("row", F.lit(None).cast("array<struct<license:string,dice:double>>").alias("licenses")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, name, dice in notices(*text_bytes(batch.column("text")), templates, threshold):
                found[text].append({"license": name, "dice": dice})
            kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], names=["row", "licenses"])

    return docs.mapInArrow(run, schema)
