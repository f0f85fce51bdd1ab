"""Language identification in two steps: the language family, then the language within it.

All decisions are linear support vector machines over character n-gram
frequencies. Families are told apart first; within a family each pair of
languages has a machine of its own, and the language with most votes wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.linear import hinge_descent, sigmoid
from panelkit.llm.text import char_blocks, has_letter, id_remainder, ngram_hashes
from panelkit.sources.readers import table_path

#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: Character n-grams of one to three signs, each hashed to its own 2**BITS features.
ORDERS, BITS = (1, 2, 3), 11
SIZE = len(ORDERS) << BITS


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def _features(codes: np.ndarray) -> list[np.ndarray]:
    return [ngram_hashes(codes, n, BITS) + (k << BITS) for k, n in enumerate(ORDERS)]


def frequencies(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Each text's n-gram shares."""
    for _, codes, starts, ends in char_blocks(texts):
        grams = _features(codes)
        for a, b in zip(starts, ends, strict=True):
            found = np.concatenate([g[a : b + 1] for g in grams])
            yield np.bincount(found, minlength=SIZE) / max(len(found), 1)


@dataclass(frozen=True)
class Machine:
    """Tells the classes ``yes`` and ``no`` apart; one column of the model's weights is its own."""

    yes: str
    no: str


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    machines: tuple[Machine, ...]
    weights: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """Language and confidence of each text; ``und`` and 0 for one without letters."""
        texts = list(texts)
        margins = np.zeros((len(texts), len(self.machines)))
        for rows, codes, starts, ends in char_blocks(texts, 1 << 18):
            sums = sum(self.weights[g] for g in _features(codes))
            total = np.concatenate([np.zeros((1, len(self.machines))), np.cumsum(sums, axis=0)])
            length = len(ORDERS) * (ends + 1 - starts)
            margins[rows] = (total[ends + 1] - total[starts]) / length[:, None]
        families = sorted({family(x) for x in self.languages})
        by_family, sure = self._vote(families, margins)
        names, scores = by_family.copy(), sure.copy()
        for one in families:
            members = [x for x in self.languages if family(x) == one]
            at = by_family == one
            names[at], inner = self._vote(members, margins[at])
            scores[at] *= inner
        absent = np.array([not has_letter(t) for t in texts], bool) | (not self.languages)
        names[absent], scores[absent] = UNKNOWN, 0.0
        return pd.DataFrame({"lang_pred": names, "score": scores.astype(float)})

    def _vote(self, classes: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most won machines, ties to the larger summed margin; its least confidence."""
        if not classes:
            return np.full(len(margins), UNKNOWN, object), np.zeros(len(margins))
        votes = np.zeros((len(margins), len(classes)))
        least = np.ones((len(margins), len(classes)))
        for k, machine in enumerate(self.machines):
            if machine.yes in classes and machine.no in classes:
                a, b = classes.index(machine.yes), classes.index(machine.no)
                p = sigmoid(3 * margins[:, k])
                votes[:, a] += (p >= 0.5) + 1e-3 * p
                votes[:, b] += (p < 0.5) + 1e-3 * (1 - p)
                least[:, a] = np.minimum(least[:, a], p)
                least[:, b] = np.minimum(least[:, b], 1 - p)
        best = votes.argmax(axis=1)
        return np.array(classes, object)[best], least[np.arange(len(best)), best]

    def identify(self, text: str | Column) -> Column:
        """Struct column (lang_pred, score) of a text column."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("lang_pred string, score double")
        def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield shared.value.predict(texts)

        return language(text)


def fit(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit a machine for each pair of families, and for each pair of languages within a family."""
    names = tuple(sorted(set(languages)))
    families = np.array([family(n) for n in languages], object)
    machines, weights = [], []
    levels = [(families, sorted(set(families)))]
    levels += [(languages, [n for n in names if family(n) == f]) for f in sorted(set(families))]
    every = np.arange(SIZE)
    for classes, members in levels:
        for yes, no in combinations(members, 2):
            at = np.flatnonzero((classes == yes) | (classes == no))
            # Frequencies are small numbers; the cost is in proportion to their squares.
            rows = [(every, x[i].astype(float)) for i in at]
            y = np.where(classes[at] == yes, 1.0, -1.0)
            weights.append(hinge_descent(rows, y, SIZE, cost=1e4, epochs=25))
            machines.append(Machine(yes, no))
    table = np.column_stack(weights) if weights else np.zeros((SIZE, 0))
    return LanguageModel(names, tuple(machines), table.astype(np.float32))


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", max_rows: int = 2000
) -> LanguageModel:
    """Fit on about ``max_rows`` documents, as many of each language, chosen by a hash of id and text.

    Rows without a language or a letter don't count, and never more than twice
    ``max_rows`` do, however often a row is repeated. Only the sample's n-gram
    frequencies come to the driver.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("language"),
        F.col(text_col).alias("body"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)).alias("draw"),
    )
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    limit = F.lit(0.0)
    for name, count in sizes.items():
        share = max_rows / len(sizes) / count
        limit = F.when(F.col("language") == name, share * 1_000_000).otherwise(limit)
    drawn = known.where(F.col("draw") < limit)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[[has_letter(t) for t in rows["body"]]]
            found = [f.astype("<f4").tobytes() for f in frequencies(rows["body"])]
            yield pd.DataFrame({"language": rows["language"].to_numpy(), "found": found})

    table = drawn.select("language", "body").mapInPandas(describe, "language string, found binary")
    table = table.limit(2 * max_rows).toArrow()
    table = table.sort_by([("language", "ascending"), ("found", "ascending")])
    if not len(table):
        return LanguageModel((), (), np.zeros((SIZE, 0), np.float32))
    x = np.stack([np.frombuffer(f, "<f4") for f in table["found"].to_pylist()])
    return fit(x, np.array(table["language"].to_pylist(), object))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; ``held_out`` marks those that were not learned from."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train(docs.where(id_remainder("doc_id", 3) != 1))
    return docs.select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), model.identify("text").alias("found")
    ).select("doc_id", "held_out", "found.*")
