"""Periodic runs: stretches of words that repeat with a fixed period, and texts without the repeats.

A run that goes on for two periods or more holds a dyadic block (2, 4, 8 ...
words at a multiple of its length) that stands again one period later. So each
block looks for its next occurrences in the window that its length serves. The
occurrences of a block are one range of the suffix array, and a wavelet tree
over that array gives the first position of a range from a given word on.
Occurrences that lie close together form an arithmetic progression; the ends
of the progression, rather than each of its members, give the periods to try.
A period is then extended as far as it holds.

All of this runs on the words of about a megabyte of text at once. A word is
numbered by its document too, so that nothing matches across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.words import word_blocks, words_of

MIN_WORDS = 12
_DOCUMENT = np.uint64(0x9E3779B97F4A7C15)
_FOUND = (
    T.StructType()
    .add("starts", T.ArrayType(T.LongType()))
    .add("lengths", T.ArrayType(T.LongType()))
    .add("periods", T.ArrayType(T.LongType()))
    .add("collapsed", "string")
)


def suffix_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each k the ranks of all stretches of 2**k codes.

    A rank is the first place in the suffix array that starts with the stretch,
    so equal stretches have equal ranks. The last ranks are all different.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    key = codes[order]
    slots = np.arange(size)
    rank = np.full(size + 1, -1, np.int64)
    ranks: list[np.ndarray] = []
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        ranks.append(rank.astype(np.int32))
        slots = slots[~new | ~np.append(new[1:], True)]
        if not len(slots):
            return order, ranks
        at = order[slots]
        key = rank[at] * (size + 1) + rank[np.minimum(at + (1 << (len(ranks) - 1)), size)] + 1
        turn = np.argsort(key, kind="stable")
        key, order[slots] = key[turn], at[turn]


class WaveletTree:
    """Finds the smallest value from a given one on in any range of an array."""

    def __init__(self, values: np.ndarray, limit: int):
        self.limit = limit
        self.levels = []
        for bit in reversed(range(limit.bit_length())):
            low = values >> bit & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(low)).astype(np.int32)))
            values = np.concatenate([values[low], values[~low]])

    def successor(self, begins: np.ndarray, ends: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value >= ``least`` among ``values[begin:end]``; ``limit`` if there is none."""
        a, b = begins, ends
        below = np.zeros(len(a), np.int64)
        for bit, lows in self.levels:
            low_a, low_b, high = lows[a], lows[b], least >> bit & 1 == 1
            below += np.where(high, low_b - low_a, 0)
            a = np.where(high, lows[-1] + a - low_a, low_a)
            b = np.where(high, lows[-1] + b - low_b, low_b)
        missing = below >= ends - begins
        a, b, found = begins, ends, np.zeros(len(begins), np.int64)
        for bit, lows in self.levels:
            low_a, low_b = lows[a], lows[b]
            high = below >= low_b - low_a
            below = np.where(high, below - (low_b - low_a), below)
            a = np.where(high, lows[-1] + a - low_a, low_a)
            b = np.where(high, lows[-1] + b - low_b, low_b)
            found += high.astype(np.int64) << bit
        return np.where(missing, self.limit, found)


def _stretch(ranks: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the period of the words at ``at`` begins and ends to hold."""
    a, b = at.copy(), at + period
    for k in reversed(range(len(ranks))):
        step = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        a, b = a + step, b + step
    end = b
    a, b = at.copy(), at + period
    for k in reversed(range(len(ranks))):
        back = np.maximum(a - (1 << k), 0)
        step = ((a >= 1 << k) & (ranks[k][back] == ranks[k][np.maximum(b - (1 << k), 0)])).astype(np.int64) << k
        a, b = a - step, b - step
    return a, end


def _candidates(order: np.ndarray, ranks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) pairs to try; each run has at least one among them."""
    size = len(order)
    pairs = np.bincount(ranks[1][:size], minlength=size)
    repeated = pairs[ranks[1][order]] > 1
    place = np.cumsum(repeated) - repeated
    tree = WaveletTree(order[repeated], size)
    for k in range(1, len(ranks) - 1):
        length = 1 << k
        at = np.arange(0, size, length)
        counts = np.bincount(ranks[k][:size], minlength=size)[ranks[k][at]]
        at, counts = at[counts > 1], counts[counts > 1]
        begins = place[ranks[k][at]]
        ends = begins + counts
        # The shortest blocks also serve the periods below three words.
        least, most = at + (1 if k == 1 else 2 * length - 1), at + 4 * length - 2
        while len(at):
            first = tree.successor(begins, ends, least)
            near = first <= np.minimum(most, size - 1)
            at, begins, ends, most, first = (v[near] for v in (at, begins, ends, most, first))
            least = tree.successor(begins, ends, first + 1)
            step = least - first
            close = step <= length // 2
            yield at[~close], (first - at)[~close]
            if close.any():
                here, there, step = at[close], first[close], step[close]
                a, b = _stretch(ranks, here, step)
                c, d = _stretch(ranks, there, step)
                yield here, step
                yield here, c - a
                yield here, d - b
                # Where the two stretches touch, every distance between them can be a period.
                longest = np.minimum(np.minimum(b - a, d - c), np.minimum((d - a) // 2, most[close] - here))
                count = np.where((a < c) & (c <= b), (longest - (there - here)) // step + 1, 0).clip(0)
                member = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield np.repeat(here, count), np.repeat(there - here, count) + member * np.repeat(step, count)
                least[close] = d - length + 1


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run in a sequence of codes, by start, then period.

    A run is a longest stretch with its smallest period, at least ``min_words``
    (5 or more) and two periods long.
    """
    if min_words < 5:
        raise ValueError("runs need at least five words")
    none = np.zeros(0, np.int64)
    order, ranks = suffix_ranks(codes) if len(codes) else (none, [])
    if len(ranks) < 3:  # no two neighbouring words stand together twice
        return none, none, none
    at, period = map(np.concatenate, zip((none, none), *_candidates(order, ranks), strict=True))
    inside = (period > 0) & (at + period < len(codes))
    at, period = at[inside], period[inside]
    start, end = _stretch(ranks, at, period)
    long = end - start >= np.maximum(min_words, 2 * period)
    found = np.unique(np.column_stack([start, end, period])[long], axis=0)
    smallest = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]
    start, end, period = found[smallest].T
    turn = np.lexsort((period, start))
    return start[turn], (end - start)[turn], period[turn]


def _collapse(text: str | None, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> str:
    """The words of a text that no run repeats, joined by one space."""
    words = words_of(text)
    if len(starts):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        words = [w for w, depth in zip(words, np.cumsum(change), strict=False) if not depth]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """(id, runs, collapsed): the periodic runs of every text, and the text with each run cut to one period.

    ``runs`` is an array of (start, length, period) in words, by start, then
    period. Words are runs of bytes without ASCII white space; ``collapsed``
    joins those that stay by one space. Null and empty texts have no runs and
    collapse to an empty text. Each row stands for itself, whatever its id. A
    text is read as a whole: a task needs about 200 bytes for each of its words.
    """

    @F.pandas_udf(_FOUND)
    def runs_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for part, hashes, bounds in word_blocks(texts):
                doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
                start, length, period = find_runs(hashes + doc * _DOCUMENT, min_words)
                cuts = np.searchsorted(start, bounds)
                for text, first, a, b in zip(texts.iloc[part], bounds, cuts, cuts[1:], strict=False):
                    runs = start[a:b] - first, length[a:b], period[a:b]
                    out.append((*runs, _collapse(text, *runs)))
            yield pd.DataFrame(out, columns=_FOUND.names)

    found = docs.select(F.col(id_col).alias("id"), runs_of(text_col).alias("found"))
    zipped = F.arrays_zip("found.starts", "found.lengths", "found.periods")
    return found.select(
        "id",
        zipped.cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
        F.col("found.collapsed").alias("collapsed"),
    )
