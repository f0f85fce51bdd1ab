"""Mix documents to target shares of their tokens by source, language and topic.

The tokens of every combination of source, language and topic are raked: scaled
to the target of each source, then of each language, then of each topic, and
again until all targets hold together. A document then stays with a probability
in proportion to how much its combination was scaled up, so the sample meets
the targets in expectation, as far as there are tokens enough. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import store_step
from panelkit.sources.readers import table_path

DIMENSIONS = ("source", "lang", "topic")
#: Words that speak for a topic; a text without any of them is "general".
TOPICS = {
    "contact": ("@", "http", "+1", "phone"),
    "legal": ("license", "copyright", "warranty", "liability"),
    "technical": ("version", "key=", "token", "password", "software"),
}
GENERAL, MISSING = "general", "(none)"


def topic_of(text: str | Column, topics: dict[str, tuple[str, ...]]) -> Column:
    """The topic with most of its words in the text, ties to the first; "general" without any."""
    lowered = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    best = F.greatest(
        F.lit(0),
        *(
            sum((lowered.contains(w).cast("int") for w in words), F.lit(0)) * len(topics) * 2 - place
            for place, words in enumerate(topics.values())
        ),
        F.lit(0),
    )
    number = F.pmod(-best, F.lit(len(topics) * 2))
    names = F.array(*(F.lit(name) for name in topics), F.lit(GENERAL))
    return F.when(best <= 0, F.lit(GENERAL)).otherwise(F.get(names, number.cast("int")))


def token_estimate(text: str) -> Column:
    """Number of words, at least 1; a null or empty text counts as one."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1))


def flattened_targets(cells: DataFrame, power: float) -> DataFrame:
    """(dimension, value, share): token shares raised to ``power`` (under 1 lifts rare values), summing to 1."""
    values = cells.select(
        F.explode(
            F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS))
        ).alias("at"),
        "tokens",
    )
    totals = values.groupBy("at.dimension", "at.value").agg(F.pow(F.sum("tokens"), power).alias("part"))
    share = F.col("part") / F.sum("part").over(Window.partitionBy("dimension"))
    return totals.select("dimension", "value", share.alias("share"))


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Scale the ``tokens`` of each cell until the shares of all dimensions meet ``targets``.

    Returns the cells with ``weight``, which sums to 1, and ``gap``, the largest
    difference of a cell's shares from their targets. Targets for values that no
    cell has are spread over the others. If targets contradict each other, no
    weights meet them all: raking ends once it no longer gets closer, with the
    topics met and the rest off by ``gap``.
    """
    start = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0))))
    for d in DIMENSIONS:
        of = targets.where(F.col("dimension") == d).select(
            F.col("value").alias(d), F.col("share").alias(f"{d}_share")
        )
        start = start.join(of, d, "left").fillna(0.0, f"{d}_share")
    weights = store_step(start)
    before = float("inf")
    while True:
        for _ in range(3):
            for d in DIMENSIONS:
                held = F.sum("weight").over(Window.partitionBy(d))
                weights = weights.withColumn(
                    "weight", F.when(held > 0, F.col("weight") * F.col(f"{d}_share") / held).otherwise(0.0)
                )
        checks = [
            F.abs(F.sum("weight").over(Window.partitionBy(d)) - F.col(f"{d}_share")) for d in DIMENSIONS
        ]
        weights = store_step(weights.withColumn("gap", F.greatest(*checks)))
        gap = weights.agg(F.max("gap")).first()[0]
        if gap is None or gap <= tolerance or gap > 0.9 * before:
            return weights.select(*DIMENSIONS, "tokens", "weight", "gap")
        before, weights = gap, weights.drop("gap")


def keeping_probabilities(weights: DataFrame, keep: float) -> DataFrame:
    """(cell, probability): min(1, c * weight / tokens), with c such that ``keep`` of all tokens stay.

    A cell with fewer tokens than its share of the sample stays whole; the
    others make up for it in proportion to their weights.
    """
    demand = Window.partitionBy(F.lit(0)).orderBy(F.desc(F.col("weight") / F.col("tokens")), *DIMENSIONS)
    whole = demand.rowsBetween(Window.unboundedPreceding, -1)
    rest = demand.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    wanted = keep * F.sum("tokens").over(everything) - F.coalesce(F.sum("tokens").over(whole), F.lit(0))
    factor = F.max(F.col("wanted") / F.nullif("left", F.lit(0.0))).over(everything)
    return weights.withColumns({"wanted": wanted, "left": F.sum("weight").over(rest)}).select(
        F.struct(*DIMENSIONS).alias("cell"),
        F.least(F.lit(1.0), factor * F.col("weight") / F.col("tokens")).alias("probability"),
    )


def described(docs: DataFrame, text_col: str, topics: dict[str, tuple[str, ...]]) -> Column:
    """Struct (source, lang, topic) of each document; a missing value is one of its own."""
    return F.struct(
        *(F.coalesce(docs[d].cast("string"), F.lit(MISSING)).alias(d) for d in ("source", "lang")),
        topic_of(docs[text_col], topics).alias("topic"),
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    power: float = 0.7,
    keep: float = 0.5,
    topics: dict[str, tuple[str, ...]] | None = None,
    targets: DataFrame | None = None,
    seed: int = 17,
) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns and a struct column ``mix``.

    ``mix`` holds source, lang, topic and the probability with which the row
    stayed; about ``keep`` of all tokens stay. The draw is a hash of the id: the
    same on every run, and the same for repeated rows and for all rows with a
    null id. Columns called ``mix`` are replaced.
    """
    topics = TOPICS if topics is None else topics
    columns = [c for c in docs.columns if c != "mix"]
    cells = store_step(
        docs.select(described(docs, text_col, topics).alias("cell"), token_estimate(text_col).alias("tokens"))
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .select("cell.*", "tokens")
    )
    weights = rake(cells, flattened_targets(cells, power) if targets is None else targets)
    rates = store_step(keeping_probabilities(weights, keep))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rows = docs.select(
        F.struct(*columns).alias("row"),
        described(docs, text_col, topics).alias("cell"),
        draw.alias("draw"),
    )
    return (
        rows.join(rates, "cell")
        .where(F.col("draw") < F.col("probability"))
        .select("row.*", F.struct("cell.*", "probability").alias("mix"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that stay in the mix, with the probability they had."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix(docs).select("doc_id", "mix.*")
