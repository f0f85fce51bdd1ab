"""A keyed table that takes upserts as appended batches (merge on read).

Each merge writes its rows to a new ``seq=<n>`` folder of the table, so
concurrent merges never share a write folder; reading keeps, per key, the row
of the highest sequence. Earlier files are never rewritten or
removed, a batch merged twice leaves the table as it was, and batches for
different keys may arrive in any order.

Many small merges make reads slower; ``compact`` writes the current view as a
new base version, and later reads of the same object prune the older
folders by their sequence (partition pruning), still without removing them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_per_key(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Each key's row with the greatest ``version``, without that column.

    A ``max_by`` aggregate rather than a window: it combines partially before
    the shuffle and needs no sort. Keys group NULL with NULL.
    """
    others = [c for c in rows.columns if c not in keys and c != version]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                           for c in rows.columns if c != version])


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.base = 0

    def merge(self, batch: DataFrame) -> None:
        """Insert or replace the batch's rows by key."""
        batch.write.mode("errorifexists").parquet(f"{self.path}/seq={time.time_ns()}")

    def read(self) -> DataFrame:
        """Current rows: for every key, its most recently merged row."""
        rows = self.spark.read.parquet(self.path).where(F.col("seq") >= self.base)
        return newest_per_key(rows, self.keys, "seq")

    def compact(self) -> None:
        """Write the current rows as one new version that later reads start from."""
        seq = time.time_ns()
        self.read().write.mode("errorifexists").parquet(f"{self.path}/seq={seq}")
        self.base = seq
