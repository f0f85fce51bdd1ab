"""Reading count cells of the wide series.

A cell counts when, trimmed of white space, it reads as a number: an optionally
signed integer or decimal, with an optional exponent (``12``, ``12.0``,
``1.2345678E7``). Everything else (``NA``, ``-``, the empty string) is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(cell: Column | str) -> Column:
    """The trimmed numeric text of a cell, '' when it does not read as a number."""
    return F.regexp_extract(_col(cell), NUMBER_PATTERN, 1)


def is_unreadable(cell: Column | str) -> Column:
    """True for a non-NULL cell that does not read as a number."""
    c = _col(cell)
    return c.isNotNull() & (number_text(c) == "")


def parse_count(cell: Column | str) -> Column:
    """A cell's count as bigint; NULL for NULL or unreadable cells.

    Text goes through double so that ``1234.0`` and ``1.2345678E7`` read as
    whole numbers; ``try_cast`` keeps an out-of-range value NULL under ANSI.
    """
    text = number_text(cell)
    return F.when(text != "", text.try_cast("double").try_cast("bigint"))


def to_long(col: Column | str) -> Column:
    """Cast text such as ``12.0`` or ``1.2E7`` to bigint through double (NULL if unreadable)."""
    return parse_count(col)
