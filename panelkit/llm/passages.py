"""Repeated passages: word windows that an earlier document, or an earlier place, already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows travel
once, packed, to the partition of their hash, where equal ones are counted and
all but the first are repeats. Repeats that overlap merge into the longest
stretches to remove. Texts stay where they are, except those that lose words.

A window that comes up many times in a batch of documents is sent once, so a
passage that a third of all documents hold does not fill one partition. Hashes
have 64 bits: among n windows, about n**2 / 2**65 pairs are taken for equal
without being so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.filters import probably_in
from panelkit.llm.words import joined_digest, rolling_hash, word_blocks, words_of
from panelkit.session import store_step
from panelkit.sources.readers import table_path

WINDOW_WORDS = 20
#: Words whose windows a task packs at a time.
_BLOCK_WORDS = 1 << 20
#: Documents as runs (id, text checksum, windows), then one entry per window.
_PACKED = "part int, ids binary, sums binary, counts binary, starts binary, hashes binary"
_LAST_ID = (1 << 63) - 1
_KEPT = (
    T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string").add("kept_sha256", "string")
)


def _planes(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones ...: high bytes seldom change, so they compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _pack(part: np.ndarray, ids, sums, starts, hashes=None) -> pd.DataFrame:
    """One row per partition number; each keeps the order of its windows."""
    order = np.argsort(part, kind="stable")
    part, ids, sums, starts = part[order], ids[order], sums[order], starts[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    rows = []
    for where in np.split(np.arange(len(part)), cuts) if len(part) else []:
        a, b = where[0], where[-1] + 1
        runs = np.flatnonzero((np.diff(ids[a:b]) != 0) | (np.diff(sums[a:b]) != 0)) + 1
        first = np.concatenate([[0], runs])
        rows.append((
            part[a],
            _planes(ids[a:b][first]),
            _planes(sums[a:b][first]),
            _planes(np.diff(np.append(first, b - a)).astype(np.uint32)),
            _planes(starts[a:b].astype(np.uint32)),
            None if hashes is None else _planes(hashes[order[a:b]]),
        ))
    return pd.DataFrame(rows, columns=["part", "ids", "sums", "counts", "starts", "hashes"])


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, sums, starts) of all windows of packed rows."""
    counts = np.concatenate([_values(c, np.uint32) for c in rows["counts"]])
    ids = np.concatenate([_values(v, np.int64) for v in rows["ids"]])
    sums = np.concatenate([_values(v, np.int64) for v in rows["sums"]])
    starts = np.concatenate([_values(v, np.uint32) for v in rows["starts"]]).astype(np.int64)
    return np.repeat(ids, counts), np.repeat(sums, counts), starts


def _first_and_later(hashes: np.ndarray, *places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries hold a hash first, and which hold it again at another place."""
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))][~new]
    again = order[~new]
    first, later = np.zeros((2, len(order)), bool)
    first[order[new]] = True
    later[again] = np.any([p[again] != p[leader] for p in places], axis=0)
    return first, later


def _packed_windows(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """All windows of (id, sum, text), by hash; repeats within a batch carry no hash."""

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.sort_values(["id", "sum"], kind="stable")
            ids, sums = rows["id"].to_numpy(), rows["sum"].to_numpy()
            for part, hashes, bounds in word_blocks(rows["text"], _BLOCK_WORDS):
                windows = np.maximum(np.diff(bounds) - words + 1, 0)
                doc = np.repeat(np.arange(len(windows)), windows)
                start = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = bounds[doc] + start
                found = rolling_hash(hashes, at, at + words)
                where = (found >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)
                where = where.astype(np.int32)
                columns = where, ids[part][doc], sums[part][doc], start
                first, later = _first_and_later(found, *columns[1:])
                yield _pack(*(c[first] for c in (*columns, found)))
                yield _pack(*(c[later] for c in columns))

    return docs.mapInPandas(hash_windows, _PACKED)


def _whole_parts(
    handle: Callable[[pd.DataFrame], pd.DataFrame],
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``handle`` to all rows of a partition at once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            yield handle(pd.concat(rows, ignore_index=True))

    return run


def repeated_spans(docs: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of words to remove: (id, sum, starts, ends), one row per document that has any.

    ``docs`` has id (long), sum (long) and text; id and sum tell documents
    apart and give their order. The tasks that count windows hold one shuffle
    partition each, about 20 bytes per window.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["hashes"].isna()
        found = [_unpack(rows[known])] if known.any() else []
        if not known.all():
            ids, sums, starts = _unpack(rows[~known])
            hashes = np.concatenate([_values(h, np.uint64) for h in rows.loc[~known, "hashes"]])
            order = np.argsort(hashes)
            same = hashes[order[1:]] == hashes[order[:-1]]
            shared = order[np.append(same, False) | np.append(False, same)]
            shared = shared[np.lexsort((starts[shared], sums[shared], ids[shared]))]
            places = ids[shared], sums[shared], starts[shared]
            _, later = _first_and_later(hashes[shared], *places)
            found.append(tuple(p[later] for p in places))
        ids, sums, starts = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((starts, sums, ids))
        owner = (ids * 31 + sums) % parts
        return _pack(*(c[order] for c in (owner.astype(np.int32), ids, sums, starts)))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sums, starts = _unpack(rows)
        order = np.lexsort((starts, sums, ids))
        ids, sums, starts = ids[order], sums[order], starts[order]
        other = np.append(True, (np.diff(ids) != 0) | (np.diff(sums) != 0))
        first = np.flatnonzero(other | np.append(True, np.diff(starts) > words))
        last = np.append(first[1:], len(starts)) - 1
        begins = np.flatnonzero(other[first])[1:]
        return pd.DataFrame({
            "id": ids[other],
            "sum": sums[other],
            "starts": np.split(starts[first], begins),
            "ends": np.split(starts[last] + words, begins),
        })

    windows = _packed_windows(docs.select("id", "sum", "text"), words, parts)
    repeats = windows.repartitionById(parts, "part").mapInPandas(_whole_parts(find_repeats), _PACKED)
    return repeats.repartitionById(parts, "part").mapInPandas(
        _whole_parts(merge), "id long, sum long, starts array<long>, ends array<long>"
    )


@F.pandas_udf(_KEPT)
def _without_spans(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, starts, ends in batches:
        out = []
        for text, froms, tos in zip(texts, starts, ends, strict=True):
            words = words_of(text)
            kept = words
            if froms is not None:
                cuts = [0, *np.column_stack([froms, tos]).ravel().tolist(), len(words)]
                kept = [w for a, b in zip(cuts[::2], cuts[1::2], strict=True) for w in words[a:b]]
            joined = b" ".join(kept).decode("utf-8", "surrogatepass")
            out.append((len(words), len(words) - len(kept), joined, joined_digest(kept)))
        yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word that lies in a repeat of an earlier window of ``words`` words.

    Returns (id, n_words, n_removed, kept, kept_sha256), one row per row of
    ``docs``; ``kept`` is the rest of the words joined by one space. Earlier is
    a smaller id or, in the same document, an earlier start. Ids are whole
    numbers; null ids come last. Rows with the same id are ordered by a
    checksum of their text, and those with the same id and text count as one
    document: they get the same result. Null texts have no words.
    """
    keyed = docs.select(
        F.col(id_col).alias("given"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("sum"),
        F.col(text_col).alias("text"),
    )
    spans = store_step(repeated_spans(keyed, words))
    marked = probably_in(keyed, spans, ["id", "sum"])
    cut = marked.where("listed").join(spans, ["id", "sum"], "left").select("given", "text", "starts", "ends")
    none = F.lit(None).cast("array<long>")
    whole = marked.where(~F.col("listed")).select("given", "text", none.alias("starts"), none.alias("ends"))
    result = cut.union(whole).select("given", _without_spans("text", "starts", "ends").alias("r"))
    return result.select(F.col("given").alias("id"), "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
