"""Words of many texts as hashes: runs of bytes other than ASCII white space."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15
#: A random number for each byte value.
_BYTE = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def joined_digest(words: Iterable[bytes]) -> str:
    """Lowercase hex SHA-256 of the words joined by one space."""
    return hashlib.sha256(b" ".join(words)).hexdigest()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    factors = np.full((2, size), _BASE, np.uint64)
    factors[1] = pow(_BASE, -1, 1 << 64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def rolling_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each stretch ``values[start:end]``, the same wherever equal values stand."""
    up, down = _powers(1 << max(len(values), 1 << 20).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    found = (total[ends] - total[starts]) * down[starts]
    found ^= found >> np.uint64(32)  # the low bits of a product mix too little
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the hashes of all words, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data])) + 1
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(edges[::2], ends), prepend=0)
    return rolling_hash(_BYTE[data], edges[::2], edges[1::2]), counts


def word_blocks(
    texts: Iterable[str | None], min_words: int = 1, max_bytes: int = 1 << 20
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, a block at a time.

    Yields (rows, hashes, bounds): the words of the k-th of these texts are
    ``hashes[bounds[k]:bounds[k + 1]]``. Text is read about ``max_bytes`` at a
    time, and a block ends once it has ``min_words``; no text is split.
    """
    part: list[bytes] = []
    found: list[tuple[np.ndarray, np.ndarray]] = []
    size = first = words = 0
    texts = list(texts)
    for i, text in enumerate(texts):
        part.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        last = i == len(texts) - 1
        if size < max_bytes and not last:
            continue
        found.append(_hash_words(part))
        words += len(found[-1][0])
        part, size = [], 0
        if words >= min_words or last:
            hashes, counts = map(np.concatenate, zip(*found, strict=True))
            yield slice(first, i + 1), hashes, np.append(0, np.cumsum(counts))
            found, words, first = [], 0, i + 1
