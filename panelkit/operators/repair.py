"""Mending reported series: one spelling per name, no gaps, no falling totals."""

from __future__ import annotations

import heapq
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import ship_by_value

ship_by_value(__name__)


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Equal for names that differ only in outer white space, case or Unicode form."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name.strip()).lower())


def carried_forward(values: Column) -> Column:
    """An array of bigint with each NULL replaced by the last value before it, or 0."""
    return F.aggregate(
        values,
        F.array().cast("array<bigint>"),
        lambda done, value: F.array_append(done, F.coalesce(value, F.try_element_at(done, F.lit(-1)), F.lit(0))),
    )


def closest_rising(values: list[int]) -> list[int]:
    """The non-decreasing sequence with the least sum of absolute differences from ``values``.

    Of several, the one that is largest everywhere. A heap holds where the cost
    of the values so far changes its slope; its top is the best last value. The
    search runs backwards over negated values, as it finds the smallest sequence.
    """
    slopes: list[int] = []
    best = []
    for value in reversed(values):
        # heapq keeps the least item on top, which here is the greatest negated value.
        heapq.heappush(slopes, value)
        if slopes[0] < value:
            heapq.heapreplace(slopes, value)
        best.append(slopes[0])
    rising, floor = [], None
    for value in reversed(best):
        floor = value if floor is None else max(floor, value)
        rising.append(floor)
    return rising


@F.pandas_udf(T.ArrayType(T.LongType()))
def never_falling(series: pd.Series) -> pd.Series:
    """:func:`closest_rising` of each array; a NULL array stays NULL."""
    return series.map(lambda values: None if values is None else closest_rising([int(v) for v in values]))
