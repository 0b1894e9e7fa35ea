"""Licence notices in documents: runs of words compared with known texts by Dice's coefficient over word bigrams.

Texts are lower-cased and reduced to letters and digits. A notice may start and end anywhere, also
inside a line, and go over many lines. A run can reach similarity s with a template of b bigrams
only if it shares at least b * s / (2 - s) of them, so most texts are compared with few templates or none.
A notice that names a version is only reported for that version.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stadtlab.sources.tables import read_table

LEAST = 0.8
#: Words of a notice up to which its version numbers must agree exactly.
SHORT = 200
#: Words after a run in which its version may stand.
AHEAD = 4
#: Licences by SPDX identifier whose terms are in the folder licence_texts.
FULL_TEXTS = ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0")
GNU_HEADER = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Notices by SPDX identifier, as authors put them into their works, and whole licences.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-1.0", GNU_HEADER.format("program", "General Public License", "1")),
    ("GPL-2.0", GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public License", "3")),
    *((name, pkgutil.get_data("stadtlab.llm", f"licence_texts/{name}.txt").decode()) for name in FULL_TEXTS),
)
WORD = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


def versions(own: list[str]) -> set[tuple[str, ...]]:
    """Version numbers among words: (2, 1) for 2.1, and (3,) for 3, 3.0 and v3."""
    found, number = set(), []
    for word in [*own, ""]:
        digits = word.removeprefix("v") if not number else word
        if digits.isdecimal():
            number.append(digits)
        elif number:
            while len(number) > 1 and number[-1] == "0":
                number.pop()
            found.add(tuple(number))
            number = []
    return found


class Templates:
    """Notices indexed by bigram."""

    def __init__(self, notices: tuple[tuple[str, str], ...], least: float):
        self.least, self.names = least, [name for name, _ in notices]
        found = [words(text) for _, text in notices]
        self.numbers = {word: i for i, word in enumerate(sorted({x for own in found for x in own}), 1)}
        codes = [self.codes(own) for own in found]
        self.known = np.unique(np.concatenate(codes))
        self.holding = np.stack([np.isin(self.known, own) for own in codes], axis=1)
        self.sizes = self.holding.sum(0)
        self.needed = self.sizes * least / (2 - least) - 1e-9
        #: Short notices name a version in few words, which similarity alone would overlook.
        self.versions = [versions(own) if len(own) <= SHORT else set() for own in found]
        #: Bigrams that a run can have, with repeated ones.
        self.reach = [int(len(own) * (2 - least) / least) + 1 for own in codes]

    def codes(self, own: list[str]) -> np.ndarray:
        """A number for each bigram; 0 if a word is in no notice."""
        ids = np.fromiter(map(self.numbers.get, own, repeat(0)), np.int64, len(own))
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * (len(self.numbers) + 1) + ids[1:], 0)

    def runs(self, own: list[str], codes: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, float, str, int, int]]:
        """(-shared bigrams, -similarity, licence, first bigram, end) of the best run from each start."""
        last: dict[tuple[str, str], int] = {}
        before = np.empty(len(codes), np.int64)
        for i, pair in enumerate(zip(own, own[1:], strict=False)):
            before[i] = last.get(pair, -1)
            last[pair] = i
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        for t in which:
            shared = self.holding[at, t] & (self.known[at] == codes)
            total = np.concatenate([[0], np.cumsum(shared)])
            ends = np.minimum(np.arange(len(codes)) + self.reach[t], len(codes))
            for start in np.flatnonzero(shared & (total[ends] - total[:-1] >= self.needed[t])):
                new = before[start : ends[start]] < start
                common = np.cumsum(new & shared[start : ends[start]])
                scores = 2 * common / (np.cumsum(new) + self.sizes[t])
                k = int(scores.argmax())
                if scores[k] >= self.least and self.versions[t] <= versions(own[start : start + k + 2 + AHEAD]):
                    yield -int(common[k]), -float(scores[k]), self.names[t], int(start), int(start) + k + 1

    def find(self, text: str) -> list[tuple[int, str, float]]:
        """(line, licence, similarity) of each notice. Of runs that overlap, the one that shares most with its template counts."""
        own = words(text)
        if len(own) < 2:
            return []
        codes = self.codes(own)
        some = np.unique(codes[codes > 0])
        at = np.minimum(np.searchsorted(self.known, some), len(self.known) - 1)
        which = np.flatnonzero(self.holding[at[self.known[at] == some]].sum(0) >= self.needed)
        if not len(which):
            return []
        taken, found = np.zeros(len(own), bool), []
        for _, score, name, start, end in sorted(self.runs(own, codes, which)):
            if not taken[start : end + 1].any():
                taken[start : end + 1] = True
                found.append((start, name, -score))
        ends = np.cumsum([len(words(line)) for line in text.split("\n")])
        return [(int(np.searchsorted(ends, start, "right")) + 1, name, score) for start, name, score in sorted(found)]


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = LEAST) -> DataFrame:
    """(doc_id, line, licence, similarity) for every licence notice in ``docs`` (doc_id, text).

    ``line`` is the one in which the notice starts, from 1. Null and empty texts have none; repeated
    rows are reported each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, least)
        for batch in batches:
            rows, lines, names, scores = [], [], [], []
            for i, text in enumerate(batch["text"]):
                for line, name, score in templates.find(text.as_py() or ""):
                    rows.append(i)
                    lines.append(line)
                    names.append(name)
                    scores.append(score)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(lines, pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "line", "licence", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, line long, licence string, similarity double")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_table(spark, data_dir, "documents"))
