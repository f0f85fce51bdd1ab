"""Quality scores of texts: naive Bayes support vectors over word and word-shape n-grams.

A text is described by which n-grams it holds: its words, and runs of up to
three word shapes ("capital word with a comma", "bar", "the word before
again"). Each indicator is scaled by the log-ratio of its counts in good and
bad texts, and a linear hinge-loss model is fitted on the scaled indicators by
dual coordinate descent. Word shapes carry layout damage, shouting and
repetition to words that the training rows never showed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.linear import fit_logistic, hinge_descent, sigmoid
from panelkit.llm.text import WordCodes, id_remainder
from panelkit.sources.readers import table_path

#: Feature numbers below ``WORDS`` stand for words, the next ``WORDS`` for word shapes.
WORDS = 1 << 16
_REPEATED = np.uint64(0xA5A5A5A5)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(code: np.ndarray) -> np.ndarray:
    return ((code * _MIX) >> np.uint64(48)).astype(np.int64)


def ngram_indicators(text: str | None, words: WordCodes) -> np.ndarray:
    """Sorted feature numbers of one text; none for a null text or one without words."""
    tokens = (text or "").split()
    if not tokens:
        return np.zeros(0, np.int64)
    code = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    word, shape = code >> np.uint64(32), code & np.uint64(0xFFFFFFFF)
    shape[1:][word[1:] == word[:-1]] = _REPEATED
    pair = shape[:-1] * np.uint64(31) + shape[1:] + np.uint64(1)
    triple = pair[:-1] * np.uint64(31) + shape[2:] + np.uint64(2)
    shapes = np.unique(_bucket(np.concatenate([shape, pair, triple]))) + WORDS
    return np.concatenate([np.unique(_bucket(word)), shapes])


def _values(features: np.ndarray) -> np.ndarray:
    """Words and shapes weigh the same in a text, however many it has of each."""
    n_words = np.searchsorted(features, WORDS)
    sizes = np.where(features < WORDS, n_words, len(features) - n_words)
    return 1 / np.sqrt(sizes)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` has one weight per feature; ``scale`` maps a margin to a probability."""

    weights: np.ndarray
    scale: tuple[float, float]

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ _values(features)) if len(features) else 0.0

    def score(self, text: str | Column) -> Column:
        """Probability (0 to 1) that a text is of good quality; null and empty texts get one too."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model, words = shared.value, WordCodes()
            a, b = model.scale
            for texts in batches:
                margins = [model.margin(ngram_indicators(t, words)) for t in texts]
                yield pd.Series(sigmoid(a * np.array(margins) + b), dtype="float64")

        return quality_score(text)


def fit(examples: Iterable[tuple[np.ndarray, int]], cost: float = 1.0) -> QualityModel:
    """Fit on (features, label 0 or 1) rows; a fifth of them only calibrates the scores.

    Without rows of both classes every text scores the share of good rows (0.5 without rows).
    """
    examples = list(examples)
    y = np.array([label for _, label in examples], float)
    if len(set(y)) < 2:
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return QualityModel(np.zeros(2 * WORDS), (0.0, float(np.log(share / (1 - share)))))
    held = np.zeros(len(y), bool)
    for label in (0, 1):
        held[np.flatnonzero(y == label)[4::5]] = True
    counts = np.ones((2, 2 * WORDS))
    for (features, label), out in zip(examples, held, strict=True):
        if not out:
            counts[int(label), features] += 1
    log_counts = np.log(counts / counts.sum(axis=1, keepdims=True))
    ratio = log_counts[1] - log_counts[0]
    rows = [(f, ratio[f] * _values(f)) for f, _ in examples]
    used = np.flatnonzero(~held)
    w = hinge_descent([rows[i] for i in used], 2 * y[used] - 1, 2 * WORDS, cost) * ratio
    model = QualityModel(w.astype(np.float32), (1.0, 0.0))
    check = np.flatnonzero(held) if len(set(y[held])) == 2 else used
    margins = np.array([model.margin(examples[i][0]) for i in check])
    a, b = fit_logistic(margins[:, None], y[check])
    return QualityModel(model.weights, (float(a), float(b)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 8000,
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label don't count. Only this bounded sample's
    feature numbers come to the driver. If documents repeat an id, some of the
    sample's are left out.
    """
    sample = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("body"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordCodes()
        for rows in batches:
            found = [ngram_indicators(t, words).astype("<i4").tobytes() for t in rows["body"]]
            yield pd.DataFrame({"key": rows["key"], "label": rows["label"], "features": found})

    chosen = texts.join(F.broadcast(sample), "key")
    key_type = chosen.schema["key"].dataType.simpleString()
    table = chosen.mapInPandas(describe, f"key {key_type}, label int, features binary").limit(max_rows).toArrow()
    rows = table.sort_by([("key", "ascending"), ("features", "ascending")])
    return fit(
        (np.frombuffer(f, "<i4").astype(np.int64), label)
        for f, label in zip(rows["features"].to_pylist(), rows["label"].to_pylist(), strict=True)
    )


def learnable(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The label rows that models may learn from: three of four, by a checksum of the id."""
    return labels.where(id_remainder(id_col, 4) != 2)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were not learned."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train(docs, learnable(labels))
    scored = docs.select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
