"""Character and word features of many texts at once, as numpy arrays."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spaces between two texts of a block; n-grams up to this length never span two texts.
GAP = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


def id_remainder(id_col: str | Column, divisor: int) -> Column:
    """crc32 of the id's text, modulo ``divisor``; a null id counts as the empty text."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % divisor


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def char_blocks(
    texts: Iterable[str | None], max_chars: int = 1 << 20
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased texts as code arrays of about ``max_chars`` characters.

    Yields (rows, codes, starts, ends): the texts at ``rows`` lie in ``codes``
    at ``starts:ends``, with ``GAP`` spaces around each. A longer text gets a
    block of its own; a null text counts as empty.
    """
    pad = " " * GAP
    part: list[str] = []
    size = first = 0
    texts = list(texts)
    for i, text in enumerate(texts):
        lowered = (text or "").lower()
        part.append(lowered)
        size += len(lowered) + GAP
        if size >= max_chars or i == len(texts) - 1:
            joined = pad + pad.join(part) + pad
            codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            lengths = np.fromiter(map(len, part), np.int64, len(part))
            ends = np.cumsum(lengths + GAP)
            yield slice(first, i + 1), codes, ends - lengths, ends
            part, size, first = [], 0, i + 1


def ngram_hashes(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hash bucket (``bits`` bits) of the n-gram that ends at each position; 0 before the first."""
    out = np.zeros(len(codes), np.int64)
    count = len(codes) - n + 1
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h += codes[k : k + count]
        h += np.uint64(n)
        h *= _MIX
        h ^= h >> np.uint64(29)
    out[n - 1 :] = (h >> np.uint64(64 - 29 - bits)) & np.uint64((1 << bits) - 1)
    return out


def _shape(word: str) -> str:
    """Runs of capitals, other letters and digits as one sign each; the rest as it is."""
    word = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word)
    return re.sub(r"\d+", "0", word)


class WordCodes(dict):
    """Maps a word to hash(lower-cased word) << 32 | hash(shape), remembering the first ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        code = (zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) >> 1) << 32
        code |= zlib.crc32(_shape(word).encode("utf-8", "surrogatepass"))
        if len(self) < self.limit:
            self[word] = code
        return code


#: Code points with the Unicode property White_Space.
_SPACES = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_SPACES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_IS_SPACE = np.zeros(0x3001, bool)
_IS_SPACE[_SPACES] = True


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def space_mask(codes: np.ndarray) -> np.ndarray:
    """Which of the code points are white space."""
    return _IS_SPACE[np.minimum(codes, 0x3000)] & (codes <= 0x3000)


class ChunkCache(dict):
    """Remembers what ``encode`` (list of texts -> values) gave for the first ``limit`` chunks.

    Frequent chunks come early; once the cache is full, others are encoded each time.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 300_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def values_of(self, chunks: list[str]) -> list:
        """The value of each chunk; those that aren't remembered are encoded together."""
        new = [c for c in set(chunks) if c not in self]
        if not new:
            return list(map(self.__getitem__, chunks))
        found = dict(zip(new, self.encode(new), strict=True))
        if len(self) < self.limit:
            self.update(found)
            return list(map(self.__getitem__, chunks))
        return [found[c] if c in found else self[c] for c in chunks]
