"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import store_step


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes as ``edges`` (a long, b long), without cycles inside a partition.

    Each task joins trees as edges arrive and keeps only those that joined two,
    so a dense group of n nodes leaves fewer than n edges in a partition.
    """

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[above]
            return node

        for rows in batches:
            kept = []
            for a, b in zip(rows["a"].tolist(), rows["b"].tolist(), strict=True):
                one, other = root(a), root(b)
                if one != other or a == b:
                    parent[max(one, other)] = min(one, other)
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")

    return edges.select("a", "b").mapInPandas(keep, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long): the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the distance covered doubles. Labels are stored in
    the shared work folder after each round; the joins are on nodes and
    labels only, and large partitions of them can be split. They merge sorted
    rows, as copies broadcast in every round would pile up in the driver.
    """
    forest = store_step(spanning_forest(edges))
    both = forest.union(forest.select("b", "a")).union(forest.select("a", F.col("a")))
    both = store_step(both.distinct())
    labels = store_step(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
    )
    while True:
        near = (
            both.join(labels.hint("merge"), F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lowered = store_step(
            labels.join(near.hint("merge"), F.col("node") == F.col("a")).select(
                "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
            )
        )
        target = lowered.select(F.col("node").alias("root"), F.col("component").alias("further"))
        jumped = store_step(
            lowered.join(target.hint("merge"), F.col("component") == F.col("root")).select(
                "node", F.col("further").alias("component"), "before"
            )
        )
        labels = jumped.select("node", "component")
        if jumped.where(F.col("component") != F.col("before")).isEmpty():
            return labels
