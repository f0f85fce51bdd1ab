"""Exact top-k search by inner product over a bit-sliced index.

Every vector component is quantised to a whole number, and the index keeps it
as bitmaps: one per binary digit, with a bit for each row of a block. A query's
scores are the sum of its components times those of each row; they are added
up for all rows of a block at once, bitmap by bitmap. The best rows are then
selected from the most significant digit of the sums downward, and rows that
tie at the boundary are settled by their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.readers import table_path

#: Rows of an index block, and queries that are compared with a block at once.
BLOCK_ROWS = 32768
QUERY_ROWS = 512
_RESULT = "query_id long, vec_id long, score long"


def _pack(bits: np.ndarray) -> np.ndarray:
    """Booleans (..., rows) as bitmaps (..., words)."""
    octets = np.packbits(bits, axis=-1, bitorder="little")
    short = -octets.shape[-1] % 8
    padded = np.pad(octets, [(0, 0)] * (octets.ndim - 1) + [(0, short)])
    return np.ascontiguousarray(padded).view(np.uint64)


class BitSlices:
    """The bit-sliced index of one block: rows in order of their id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        values = values[order]
        self.low = values.min(axis=0)
        self.digits = max(1, int((values.max(axis=0) - self.low).max()).bit_length())
        shifted = (values - self.low).T
        #: One bitmap per component and binary digit of its distance from the smallest value.
        self.slices = np.stack([_pack((shifted >> d & 1).astype(bool)) for d in range(self.digits)], 1)
        self.present = _pack(np.ones(len(ids), bool))

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Binary digits, least first, of every row's score minus the returned constant.

        A component with a negative weight counts by its complement, so that
        only non-negative numbers are added.
        """
        weight = np.abs(query)
        flip = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
        slices = self.slices ^ flip[:, None, None]
        top = (1 << self.digits) - 1
        constant = int(query @ self.low) - int(weight[query < 0].sum()) * top
        width = int(weight.max()).bit_length()
        places: list[list[np.ndarray]] = [[] for _ in range(width + self.digits)]
        for w in range(width):
            chosen = slices[(weight >> w & 1).astype(bool)]
            for d in range(self.digits):
                places[w + d].append(chosen[:, d])
        digits, carried = [], []
        while places or carried:
            parts = (places.pop(0) if places else []) + carried
            carried = []
            bitmaps = np.concatenate(parts) if parts else self.present[None] & np.uint64(0)
            while len(bitmaps) > 1:
                # Three bitmaps of one place add up to one of it and one of the next.
                n = len(bitmaps) // 3
                if n:
                    a, b, c = bitmaps[: 3 * n].reshape(3, n, -1)
                    either = a ^ b
                    carried.append((a & b) | (c & either))
                    bitmaps = np.concatenate([either ^ c, bitmaps[3 * n :]])
                else:
                    carried.append((bitmaps[0] & bitmaps[1])[None])
                    bitmaps = (bitmaps[0] ^ bitmaps[1])[None]
            digits.append(bitmaps[0] if len(bitmaps) else self.present & np.uint64(0))
        return digits, constant

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``query_id``, ties to the smaller id."""
        digits, constant = self.sums(query)
        tied = self.present
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        if own.start < own.stop:
            mask = np.zeros(len(self.ids), bool)
            mask[own] = True
            tied = tied & ~_pack(mask)
        sure = tied & np.uint64(0)
        for digit in reversed(digits):
            better = sure | (tied & digit)
            count = int(np.bitwise_count(better).sum())
            if count > k:
                tied = tied & digit
            else:
                sure, tied = better, tied & ~digit
                if count == k:
                    tied = tied & np.uint64(0)
                    break
        rows = self._rows(sure)
        rows = np.concatenate([rows, self._rows(tied)[: k - len(rows)]])
        scores = np.full(len(rows), constant)
        for place, digit in enumerate(digits):
            scores += (digit[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << place
        return self.ids[rows], scores

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), count=len(self.ids), bitorder="little"))


def quantised(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """(id, values array<long>): floor(steps * component); without null ids and incomplete vectors."""
    values = F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps))
    finite = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    return vectors.where(F.col(id_col).isNotNull() & finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), values.alias("values")
    )


def top_k(
    vectors: DataFrame, query_every: int, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 256
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose id ``query_every`` divides.

    Returns (query_id, rank, vec_id, score). Rows with a null id, and vectors
    that are null, empty or hold null or non-finite components, take no part.
    Of rows that repeat an id, the one with the largest vector counts. All
    vectors must have the same length, and scores must fit 64 bits.
    """
    rows = quantised(vectors, id_col, vector_col, steps).groupBy("id").agg(F.max("values").alias("values"))
    count = rows.count()
    blocks, groups = count // BLOCK_ROWS + 1, count // query_every // QUERY_ROWS + 1

    def number(of: int, seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(of)).cast("int")

    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    candidates = rows.select("id", "values", number(blocks, 1).alias("block"), every_group)
    queries = rows.where(F.col("id") % query_every == 0).select(
        "id", "values", number(groups, 2).alias("group"), every_block
    )

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            index = BitSlices(candidates["id"].to_numpy(), np.stack(candidates["values"]))
            for query_id, values in zip(queries["id"], queries["values"], strict=True):
                ids, scores = index.search(query_id, values, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat(found)

    best = (
        queries.groupBy("block", "group")
        .cogroup(candidates.groupBy("block", "group"))
        .applyInPandas(compare, _RESULT)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(table_path(data_dir, "embeddings")), query_every=50)
