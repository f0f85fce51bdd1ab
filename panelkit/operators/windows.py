"""Per-entity window operators over ordered panels.

All frames count rows, not days. Each function takes the partition keys and the
order, so windows that share them share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: list[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_per_key(
    df: DataFrame, keys: list[str], order: list[str | Column], where: Column | None = None
) -> DataFrame:
    """The first qualifying row of each key in the given order.

    ``row_number() == 1`` is planned as a group limit, which trims each
    partition before the shuffle.
    """
    src = df.where(where) if where is not None else df
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return src.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, tiebreak: list[Column] = ()) -> DataFrame:
    """The row with the greatest ``order_col`` per key, kept even if its measures are NULL."""
    return first_per_key(df, keys, [F.col(order_col).desc(), *tiebreak])


def daily_change(
    df: DataFrame, keys: list[str], order: str, cols: list[str], suffix: str = "_change"
) -> DataFrame:
    """Cumulative to incremental: value minus the previous row's; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.lag(c, 1).over(w) for c in cols})


def rolling_mean(
    df: DataFrame, keys: list[str], order: str, cols: list[str], rows: dict[str, int]
) -> DataFrame:
    """Trailing means over ``n`` rows (this and n-1 before), partial frames allowed.

    ``rows`` maps an output suffix to a frame length, e.g. {"_week": 7}.
    """
    base = Window.partitionBy(*keys).orderBy(order)
    out = {}
    for suffix, n in rows.items():
        w = base.rowsBetween(-(n - 1), Window.currentRow)
        for c in cols:
            out[f"{c}{suffix}"] = F.avg(c).over(w)
    return df.withColumns(out)


def rolling_sum(
    df: DataFrame, keys: list[str], order: str, cols: list[str], rows: dict[str, int]
) -> DataFrame:
    """Trailing sums over ``n`` rows, NULLs skipped, NULL when the frame has no value."""
    base = Window.partitionBy(*keys).orderBy(order)
    out = {}
    for suffix, n in rows.items():
        w = base.rowsBetween(-(n - 1), Window.currentRow)
        for c in cols:
            out[f"{c}{suffix}"] = F.sum(c).over(w)
    return df.withColumns(out)
