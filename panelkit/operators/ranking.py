"""Sorting and top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: list[str | Column]) -> DataFrame:
    return df.orderBy(*order)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final task, so the report
    costs one pass and k rows per partition, never a full sort.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows (the limit above), so one task is fine.
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))
