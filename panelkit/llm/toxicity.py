"""Toxicity scores of texts from class-conditional Kneser-Ney models.

Two character models, one of toxic and one of ordinary texts, discount their
own n-gram counts and fall back on the same lower-order continuation counts,
taken from the whole corpus. So an expression that neither class has shown
often counts for neither. A text's score rests on the length-normalised
difference of the two log-likelihoods, over the whole text and over short
windows: a few insults stand out however long the text around them is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.filters import probably_in
from panelkit.llm.linear import fit_logistic, sigmoid
from panelkit.llm.text import GAP, char_blocks, id_remainder, ngram_hashes
from panelkit.session import store_step
from panelkit.sources.readers import table_path

#: Characters of an n-gram, and bits of its hash: a model has at most 2**BITS entries.
ORDER, BITS = 4, 21
#: Part of a count that goes to the shared lower order.
DISCOUNT = 0.75
#: Characters of a window, and the mean log-likelihood difference from which it counts as toxic.
WINDOW, STRONG = GAP, 1.0
_COUNTS = "gram int, history int, suffix int, middle int, toxic long, ordinary long"


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Counts of every n-gram of ``texts`` (body, label 1, 0 or null), with its context hashes.

    Every text makes n-grams known; only labelled ones add to the class counts.
    Each task sums its texts first and emits one row per n-gram.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 1 << BITS
        context = np.full((3, size), -1, np.int32)
        by_class = np.zeros((2, size), np.int64)
        for rows in batches:
            for label in (None, 0, 1):
                chosen = rows["label"].isna() if label is None else rows["label"] == label
                for _, codes, _, _ in char_blocks(rows.loc[chosen, "body"]):
                    gram = ngram_hashes(codes, ORDER, BITS)
                    shorter = ngram_hashes(codes, ORDER - 1, BITS)
                    inner = ngram_hashes(codes, ORDER - 2, BITS)
                    context[0, gram[ORDER:]] = shorter[ORDER - 1 : -1]
                    context[1, gram[ORDER:]] = shorter[ORDER:]
                    context[2, gram[ORDER:]] = inner[ORDER - 1 : -1]
                    if label is not None:
                        by_class[label] += np.bincount(gram[ORDER:], minlength=size)
        seen = np.flatnonzero(context[0] >= 0)
        for part in np.array_split(seen, len(seen) // 100_000 + 1):
            yield pd.DataFrame(
                {
                    "gram": part,
                    "history": context[0, part],
                    "suffix": context[1, part],
                    "middle": context[2, part],
                    "toxic": by_class[1, part],
                    "ordinary": by_class[0, part],
                }
            )

    counts = texts.select("body", F.col("label").cast("double")).mapInPandas(count, _COUNTS)
    return counts.groupBy("gram").agg(
        F.max(F.struct("history", "suffix", "middle")).alias("context"),
        F.sum("toxic").alias("toxic"),
        F.sum("ordinary").alias("ordinary"),
    ).select("gram", "context.*", "toxic", "ordinary")


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log of the toxic over the ordinary Kneser-Ney probability of each n-gram."""
    histories = counts.groupBy("history").agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")),
        *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in ("toxic", "ordinary")),
    )
    endings = counts.groupBy("suffix", "middle").agg(F.count("*").alias("before"))
    middles = endings.groupBy("middle").agg(
        F.sum("before").alias("middle_total"), F.count("*").alias("endings")
    )
    shared = (F.col("before") - DISCOUNT + DISCOUNT * F.col("endings") * 0.01) / F.col("middle_total")

    def probability(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + F.col(f"{c}_freed") * F.col("shared")
        return F.when(F.col(f"{c}_total") > 0, own / F.col(f"{c}_total")).otherwise(F.col("shared"))

    return (
        counts.join(histories, "history")
        .join(endings, ["suffix", "middle"])
        .join(middles, "middle")
        .withColumn("shared", shared)
        .select("gram", F.log(probability("toxic") / probability("ordinary")).cast("float").alias("ratio"))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """``ratios``: log-likelihood ratio by n-gram hash; ``scale``: calibration coefficients."""

    ratios: np.ndarray
    scale: np.ndarray

    def evidence(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: mean log-likelihood difference, and log share of strongly toxic windows."""
        out = []
        for _, codes, starts, ends in char_blocks(texts):
            ratio = self.ratios[ngram_hashes(codes, ORDER, BITS)].astype(np.float64)
            total = np.concatenate([[0.0], np.cumsum(ratio)])
            strong = total[WINDOW:] - total[:-WINDOW] > STRONG * WINDOW
            windows = np.concatenate([[0], np.cumsum(strong)])
            length = np.maximum(ends - starts, 1)
            share = (windows[np.maximum(ends - WINDOW + 1, starts)] - windows[starts]) / length
            out.append(np.column_stack([(total[ends] - total[starts]) / length, np.log(share + 1e-4)]))
        return np.concatenate(out) if out else np.zeros((0, 2))

    def score(self, text: str | Column) -> Column:
        """Probability (0 to 1) that a text is toxic; null and empty texts get one too."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def toxicity_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                model = shared.value
                z = model.evidence(texts) @ model.scale[:-1] + model.scale[-1]
                yield pd.Series(sigmoid(z), dtype="float64")

        return toxicity_score(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    calibration_rows: int = 4000,
) -> ToxicityModel:
    """Count all of ``docs``, by class where ``labels`` has a 0 or 1, and calibrate the scores.

    All documents add to the shared counts. A fifth of the labelled ones stays
    out of the class counts; at most ``calibration_rows`` of them turn
    log-likelihoods into probabilities. Rows
    with a null id or label only add to the shared counts. Without labels of
    both classes every text scores the share of toxic rows (0 without rows).
    The model that comes to the driver has at most ``2**BITS`` numbers.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("key"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .withColumn("spare", F.pmod(F.xxhash64("key"), F.lit(5)) == 0)
    )
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("body"))
    learned = known.where(~F.col("spare")).select("key", "label")
    # Only texts that may have a label travel to meet it.
    marked = probably_in(texts, learned, ["key"])
    labelled = marked.where("listed").join(learned, "key", "left").select("body", "label")
    others = marked.where(~F.col("listed")).select("body", F.lit(None).cast("int").alias("label"))
    counts = store_step(count_ngrams(labelled.union(others)))
    table = log_ratios(counts).toArrow()
    ratios = np.zeros(1 << BITS, np.float32)
    ratios[table["gram"].to_numpy()] = table["ratio"].to_numpy()

    raw = ToxicityModel(ratios, np.zeros(3))
    sample = known.where("spare").orderBy(F.xxhash64("key", F.lit(1)), "key").limit(calibration_rows)
    shared = docs.sparkSession.sparkContext.broadcast(raw)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            mean, share = shared.value.evidence(rows["body"]).T
            yield pd.DataFrame({"label": rows["label"], "mean": mean, "share": share})

    # Documents may repeat an id, so the joined rows have a limit of their own.
    found = texts.join(F.broadcast(sample), "key").mapInPandas(
        measure, "label int, mean double, share double"
    ).limit(calibration_rows).toArrow().to_pandas().sort_values(["mean", "share", "label"])
    y = found["label"].to_numpy(float)
    if len(set(y)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6))
        return ToxicityModel(np.zeros_like(ratios), np.array([0, 0, np.log(share / (1 - share))]))
    return ToxicityModel(ratios, fit_logistic(found[["mean", "share"]].to_numpy(), y))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were not learned."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train(docs, labels.where(id_remainder("doc_id", 4) != 2))
    scored = docs.select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
