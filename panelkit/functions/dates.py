"""Date helpers: day-column names of the wide series and US date strings."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wide-series day column is named d_M_D_YY, month and day unpadded, year 20YY.
DAY_COLUMN = re.compile(r"^d_(\d{1,2})_(\d{1,2})_(\d{2})$")


def day_column_date(name: str) -> dt.date | None:
    """The day a column name stands for, or None if it is not a day column."""
    m = DAY_COLUMN.match(name)
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(2000 + year, month, day)
    except ValueError:
        return None


def day_columns(columns: list[str]) -> list[tuple[str, dt.date]]:
    """(name, date) of every day column, in input order."""
    out = []
    for c in columns:
        d = day_column_date(c)
        if d is not None:
            out.append((c, d))
    return out


def day_column_name(day: dt.date) -> str:
    return f"d_{day.month}_{day.day}_{day.year % 100:02d}"


def column_from_header(header: str) -> str:
    """The column name for a header of the published files: ``1/22/20`` is d_1_22_20, ``A/B c`` is A_B_c."""
    name = re.sub(r"[/ ]", "_", header)
    return f"d_{name}" if day_column_date(f"d_{name}") else name


def parse_us_date(col: Column | str, formats: tuple[str, ...] = ("M/d/yy", "yyyy-MM-dd")) -> Column:
    """Parse unpadded US (``1/2/20``) or ISO date text; NULL when no format fits.

    Single-letter month and day patterns accept one or two digits, so no
    padding pass is needed; an impossible day such as ``2/30/20`` gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = [F.try_to_date(c, fmt) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
