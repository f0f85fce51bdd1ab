"""Derived-column expressions: rates, per-capita figures, days since, mobility index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_rate(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double: 0 when ``den`` is 0, else NULL if either is NULL."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def per_capita(count: Column | str, population: Column | str, per: float = 1000.0) -> Column:
    """Count per ``per`` inhabitants in double precision; NULL for a missing or non-positive population."""
    c, p = _col(count).cast("double"), _col(population).cast("double")
    return F.when(p > 0, c * F.lit(float(per)) / p)


def days_since(date: Column | str, origin: Column | str) -> Column:
    """Whole days from ``origin`` to ``date``."""
    return F.datediff(_col(date), _col(origin))


def composite_index(cols: list[str]) -> Column:
    """Plain sum of the given measures as double; NULL if any one is NULL."""
    total = None
    for c in cols:
        term = F.col(c).cast("double")
        total = term if total is None else total + term
    return total
