"""License notices in texts, found by their likeness to known notices.

Passages of a text are compared with notices by the Dice coefficient of their
sets of word pairs. A window slides over the words, wherever lines and
paragraphs end, so a notice is found inside a longer passage too. Only notices
that share enough word pairs with the whole text are looked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.readers import table_path

#: Licenses whose whole text lies in ``license_texts``.
_WHOLE = (
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC",
    "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0",
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at"
)
#: Names and versions of the GNU licenses.
_GNU = {
    "GPL": ("GNU General Public License", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _short_notices() -> dict[str, tuple[str, ...]]:
    """One-line notices and standard headers by SPDX identifier."""
    notices = {
        "Apache-2.0": (
            "Licensed under the Apache License, Version 2.0.",
            _APACHE,
            f"{_APACHE} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
            'to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
            "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
            "language governing permissions and limitations under the License.",
        ),
        "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
        "BSD-3-Clause": (
            "Released under the BSD License.",
            "Released under the BSD 3-Clause License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        ),
        "CC0-1.0": (
            "Released under CC0 1.0.",
            "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication.",
        ),
        "ISC": ("Released under the ISC License.",),
        "LGPL-2.0": (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Library General Public License as published by the Free Software Foundation; either version 2 of "
            "the License, or (at your option) any later version.",
        ),
        "MIT": (
            "Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            'and associated documentation files (the "Software"), to deal in the Software without '
            "restriction",
        ),
        "MPL-1.1": (
            "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
            '"License"); you may not use this file except in compliance with the License.',
        ),
        "MPL-2.0": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    }
    for short, (name, versions) in _GNU.items():
        for version in versions:
            spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            notices[spdx] = (
                f"This work is licensed under the {name}, version {version}.",
                f"This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{name} as published by the Free Software Foundation, either version {version} of the License, "
                "or (at your option) any later version.",
            )
    for short, name in _CREATIVE_COMMONS.items():
        for version, area in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            notices[f"CC-{short}-{version}"] = (
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {area} License.",
            )
    return notices


def _whole_text(name: str) -> str:
    return (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")


#: License notices by SPDX identifier: one-line notices, standard headers and whole texts.
NOTICES = {
    name: texts + ((_whole_text(name),) if name in _WHOLE else ()) for name, texts in _short_notices().items()
}
_WORD = re.compile(r"\w+")


def word_pairs(passage: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words in lower case, without punctuation; of one word, it and nothing."""
    words = _WORD.findall(passage.lower())
    return frozenset(zip(words, words[1:] or [""], strict=False))


class NoticeIndex:
    """Notices by word pair. ``threshold``: the Dice coefficient from which a passage counts as a notice."""

    def __init__(self, notices: dict[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        known = [(name, text, word_pairs(text)) for name, texts in notices.items() for text in texts]
        known = [k for k in known if k[2]]
        self.names = [name for name, _, _ in known]
        self.sizes = np.array([len(pairs) for _, _, pairs in known], np.int64)
        #: Word pairs that a passage must share with each notice, and the most that it can span.
        self.least = self.sizes * threshold / (2 - threshold) - 1e-9
        self.reach = [2 * len(_WORD.findall(text)) for _, text, _ in known]
        words = sorted({word for _, _, pairs in known for pair in pairs for word in pair} | {""})
        self.words = {word: number for number, word in enumerate(words)}
        coded = [[self._code(*map(self.words.get, pair)) for pair in pairs] for _, _, pairs in known]
        self.codes = np.unique(np.array([c for codes in coded for c in codes], np.int64))
        self.member = np.zeros((len(self.codes), len(known)), bool)
        for number, codes in enumerate(coded):
            self.member[np.searchsorted(self.codes, codes), number] = True
        self.single = {text: name for name, _, pairs in known for text, after in pairs if not after}

    def _code(self, first, second):
        return first * len(self.words) + second

    def passages(self, words: list[str]) -> Iterator[tuple[int, float, str, int, int]]:
        """(shared pairs, Dice coefficient, name, first word, end) of the passages that are like a notice.

        The best passage begins where a run of shared pairs begins, as each
        shared pair before it would add to its likeness.
        """
        yield from ((1, 1.0, self.single[w], i, i + 1) for i, w in enumerate(words) if w in self.single)
        if len(words) < 2 or not len(self.codes):
            return
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        codes = self._code(ids[at], ids[at + 1])
        row = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        same = self.codes[row] == codes
        at, row = at[same], row[same]
        likely = np.flatnonzero(self.member[np.unique(row)].sum(0) >= self.least)
        if not len(likely):
            return
        last: dict[tuple[str, str], int] = {}
        before = np.empty(len(words) - 1, np.int64)  # where each pair stood last
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            before[i] = last.get(pair, -1)
            last[pair] = i
        for number in likely.tolist():
            shared = np.zeros(len(before) + 1, bool)
            shared[at[self.member[row, number]] + 1] = True
            starts = np.flatnonzero(shared[1:] & ~shared[:-1])
            total, reach = np.cumsum(shared), self.reach[number]
            ahead = total[np.minimum(starts + reach, len(before))] - total[starts]
            for i in starts[ahead >= self.least[number]].tolist():
                new = before[i : i + reach] < i
                common = np.cumsum(new & shared[i + 1 : i + 1 + reach])
                dice = 2 * common / (np.cumsum(new) + self.sizes[number])
                k = int(dice.argmax())
                if dice[k] >= self.threshold:
                    yield int(common[k]), float(dice[k]), self.names[number], i, i + k + 2

    def scan(self, text: str | None) -> dict[str, float]:
        """Largest Dice coefficient of each license that a text names.

        Where notices are alike, a passage counts for the one with which it
        shares most; without a version, for the newest.
        """
        words = _WORD.findall((text or "").lower())
        found: dict[str, float] = {}
        taken = np.zeros(len(words), bool)
        for _, dice, name, start, end in sorted(self.passages(words), reverse=True):
            if 2 * taken[start:end].sum() <= end - start:
                taken[start:end] = True
                found[name] = max(dice, found.get(name, 0.0))
        return found


def license_matches(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    notices: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """(id, license, dice): the licenses that each document names; none, and null texts, give one null row.

    Repeated rows are scanned each; null ids stay null.
    """
    known = NoticeIndex(NOTICES if notices is None else notices, threshold)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("license array<string>, dice array<double>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for texts in batches:
            found = [index.scan(text) for text in texts]
            yield pd.DataFrame({"license": [list(f) for f in found], "dice": [list(f.values()) for f in found]})

    # Ids stay outside the function: pandas would read a column with nulls as floats.
    found = docs.select(F.col(id_col).alias("id"), scan(text_col).alias("found"))
    pairs = F.arrays_zip("found.license", "found.dice")
    return found.select("id", F.explode_outer(pairs).alias("m")).select("id", "m.license", "m.dice")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    found = license_matches(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumnRenamed("id", "doc_id")
