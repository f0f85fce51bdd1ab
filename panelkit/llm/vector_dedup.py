"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Every vector is projected on many random lines and enters the lists of those
lines on which it reaches furthest, where few others are. Each list is ordered
by the projected value; a vector collides with those in a window around it.
Pairs with enough collisions are verified by their cosine. How many are enough
is calibrated on random pairs that are exactly as similar as the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.session import store_step
from panelkit.sources.readers import table_path

#: Random lines, how many of them each vector enters, and the half-width of a window.
LINES, ENTERED, WINDOW = 4096, 10, 0.5


def entries(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """(lines, values) of each unit vector: the lines on which it reaches furthest, and how far."""
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], LINES)).astype(np.float32)
    values = vectors.astype(np.float32) @ directions
    lines = np.argpartition(-values, ENTERED, axis=1)[:, :ENTERED]
    return lines, np.take_along_axis(values, lines, axis=1)


def calibrated_count(length: int, cosine: float, recall: float = 0.98, pairs: int = 2000) -> int:
    """Most collisions that still ``recall`` of all pairs with exactly this cosine have (1 at least)."""
    rng = np.random.default_rng(12)
    one = rng.normal(size=(pairs, length))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off = rng.normal(size=(pairs, length))
    off -= (off * one).sum(axis=1, keepdims=True) * one
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
    (lines_a, at_a), (lines_b, at_b) = entries(one), entries(cosine * one + np.sqrt(1 - cosine**2) * off)
    near = np.abs(at_a[:, :, None] - at_b[:, None, :]) <= WINDOW
    collisions = ((lines_a[:, :, None] == lines_b[:, None, :]) & near).sum(axis=(1, 2))
    return max(1, int(np.quantile(collisions, 1 - recall, method="lower")))


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def colliding_pairs(vectors: DataFrame, least: int) -> DataFrame:
    """(a, b): ids of vectors (id, label, vector) of one label with ``least`` collisions or more."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 2000):
                part = rows.iloc[at : at + 2000]
                x = np.stack(part["vector"]).astype(float)
                lines, values = entries(x / np.linalg.norm(x, axis=1, keepdims=True))
                yield pd.DataFrame(
                    {
                        "id": np.repeat(part["id"].to_numpy(), ENTERED),
                        "label": np.repeat(part["label"].to_numpy(), ENTERED),
                        "line": lines.ravel(),
                        "value": values.ravel(),
                    }
                )

    label_type = vectors.schema["label"].dataType.simpleString()
    listed = vectors.select("id", "label", "vector").mapInPandas(
        project, f"id long, label {label_type}, line int, value float"
    )
    listed = listed.withColumn("cell", F.floor(F.col("value") / WINDOW))
    home = listed.withColumn("meets", F.col("cell")).alias("home")
    guest = listed.withColumn("meets", F.explode(F.array("cell", F.col("cell") + 1))).alias("guest")
    same_cell = F.col("home.cell") == F.col("guest.cell")
    return (
        home.join(
            guest,
            (F.col("home.label") == F.col("guest.label"))
            & (F.col("home.line") == F.col("guest.line"))
            & (F.col("home.meets") == F.col("guest.meets"))
            & (F.abs(F.col("home.value") - F.col("guest.value")) <= WINDOW)
            & (~same_cell | (F.col("home.id") < F.col("guest.id"))),
        )
        .groupBy(
            F.least("home.id", "guest.id").alias("a"), F.greatest("home.id", "guest.id").alias("b")
        )
        .count()
        .where(F.col("count") >= least)
        .select("a", "b")
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(id, n_links, component) of every row of ``vectors``.

    Vectors of the same label with at least this cosine are linked; equal ones
    always are, and are searched once. A row with a null id or label, or whose
    vector is null, empty, zero or holds null or non-finite components, links
    with nothing and is its own component. All vectors must have the same length.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fit = finite & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(fit & F.col(id_col).isNotNull(), F.col(label_col)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    distinct = store_step(
        rows.where(F.col("label").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    first = distinct.select(F.size("vector").alias("length")).first()
    least = calibrated_count(first["length"], cosine) if first else 1
    sides = [
        distinct.select(
            F.col("id").alias(side), F.col("vector").alias(f"{side}_vector"), F.col("copies").alias(f"{side}_copies")
        )
        for side in ("a", "b")
    ]
    similar = _dot("a_vector", "b_vector") / F.sqrt(
        _dot("a_vector", "a_vector") * _dot("b_vector", "b_vector")
    )
    links = store_step(
        colliding_pairs(distinct, least)
        .join(sides[0], "a")
        .join(sides[1], "b")
        .where(similar >= cosine)
        .select("a", "b", "a_copies", "b_copies")
    )
    each = F.explode(
        F.array(
            F.struct(F.col("a").alias("id"), F.col("b_copies").alias("linked")),
            F.struct(F.col("b").alias("id"), F.col("a_copies").alias("linked")),
        )
    )
    linked = links.select(each.alias("side")).groupBy("side.id").agg(F.sum("side.linked").alias("linked"))
    components = connected_components(links).withColumnRenamed("node", "id")
    found = (
        distinct.join(linked, "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return rows.join(found, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding; one of each component is kept."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )
