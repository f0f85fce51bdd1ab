"""Near-duplicate texts by SimHash fingerprints and anchor points.

Fingerprints at most four bits apart are linked, and linked groups share a
component. The 64 bits are cut into three blocks; two linked fingerprints
differ by at most one bit in one of them. A block's anchors are the words of
the binary Golay code, which cover all 23-bit words within three bits: each
fingerprint is at home at its one anchor within that radius, and visits every
anchor within the radius plus one. Two linked fingerprints thus meet at the
home anchor of either. The other two blocks then differ by at most four bits,
so one of five parts of them is equal, which keeps the groups small however
many fingerprints there are. Whatever meets is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.session import store_step
from panelkit.sources.readers import table_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: First bit and number of bits of each block, and how many parts the rest of a fingerprint has.
BLOCKS = ((0, 21), (21, 21), (42, 22))
PARTS = MAX_DISTANCE + 1
#: Generator polynomial and radius of the Golay code of length 23.
_GENERATOR, _LENGTH, _RADIUS = 0xC75, 23, 3


def fingerprint(text: str | None) -> int:
    """64-bit SimHash over the hashes of all word shingles, as a signed integer.

    Words are runs without ASCII white space, with A-Z in lower case. A shorter
    text is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()]
    ends = starts[SHINGLE_WORDS:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends, strict=False)]
    # How often each value of each of the eight bytes occurs gives the count of every bit.
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + _OCTET
    counts = np.bincount(octets.ravel(), minlength=8 * 256).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


_OCTET = np.arange(8) * 256
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator; 0 for anchors."""
    rest = words.copy()
    for bit in range(_LENGTH - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _patterns(weight: int) -> tuple[np.ndarray, np.ndarray]:
    """All 23-bit words of up to ``weight`` bits by syndrome: the words, and where each syndrome begins."""
    words = np.array(
        [sum(1 << b for b in bits) for w in range(weight + 1) for bits in combinations(range(_LENGTH), w)]
    )
    syndromes = _syndrome(words)
    order = np.argsort(syndromes, kind="stable")
    return words[order], np.searchsorted(syndromes[order], np.arange(2**11 + 1))


def meeting_keys(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every place where fingerprints meet: anchors within the radius plus ``reach``."""
    words, begins = _patterns(_RADIUS + reach)
    bits = prints.astype(np.int64).view(np.uint64)
    rows, keys = [], []
    for number, (first, size) in enumerate(BLOCKS):
        block = ((bits >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64)
        low = bits & np.uint64((1 << first) - 1)
        rest = low | ((bits >> np.uint64(first + size)) << np.uint64(first) if first + size < 64 else np.uint64(0))
        syndrome = _syndrome(block)
        count = begins[syndrome + 1] - begins[syndrome]
        row = np.repeat(np.arange(len(bits)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        anchor = block[row] ^ words[begins[syndrome][row] + step]
        for part, (at, width) in enumerate(_part_bits(size)):
            value = ((rest >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)
            rows.append(row)
            keys.append((((number * PARTS + part) << _LENGTH | anchor) << 10) | value[row])
    return np.concatenate(rows), np.concatenate(keys)


def _part_bits(block_size: int) -> list[tuple[int, int]]:
    """First bit and width of each part of the bits outside a block."""
    cuts = [(64 - block_size) * k // PARTS for k in range(PARTS + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _first_meeting(difference: Column) -> Column:
    """Number of the first block and part at which a linked pair meets, so that it is reported once."""
    found = F.lit(-1)
    for number, (first, size) in reversed(list(enumerate(BLOCKS))):
        mask = ((1 << size) - 1) << first
        within = F.bit_count(difference.bitwiseAND(F.lit(_signed(mask)))) <= 1
        part = F.lit(-1)
        for k, (at, width) in reversed(list(enumerate(_part_bits(size)))):
            bits = sum(1 << (b if b < first else b + size) for b in range(at, at + width))
            equal = difference.bitwiseAND(F.lit(_signed(bits))) == 0
            part = F.when(equal, number * PARTS + k).otherwise(part)
        found = F.when(within, part).otherwise(found)
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_pairs(prints: DataFrame) -> DataFrame:
    """(a, b): ids of all pairs of distinct fingerprints (print long, id long) at most four bits apart.

    The meeting places are many times larger than the fingerprints from which Spark
    estimates them, so they are merged and never broadcast.
    """

    def places(reach: int):
        def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                values, ids = rows["print"].to_numpy(), rows["id"].to_numpy()
                for at in range(0, len(values), 2000):
                    row, key = meeting_keys(values[at : at + 2000], reach)
                    yield pd.DataFrame({"key": key, "print": values[at + row], "id": ids[at + row]})

        return emit

    schema = "key long, print long, id long"
    home = prints.mapInPandas(places(0), schema).alias("home")
    guest = prints.mapInPandas(places(1), schema).alias("guest")
    difference = F.col("home.print").bitwiseXOR(F.col("guest.print"))
    return home.hint("merge").join(
        guest,
        (F.col("home.key") == F.col("guest.key"))
        & (F.col("home.print") < F.col("guest.print"))
        & (F.bit_count(difference) <= MAX_DISTANCE)
        & (_first_meeting(difference) == F.shiftright(F.col("home.key"), _LENGTH + 10)),
    ).select(F.col("home.id").alias("a"), F.col("guest.id").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print, component) of every document: its fingerprint and the smallest id it is linked to.

    Documents with the same fingerprint are linked, those without words too. A
    document with a null id takes part in no link; it gets the component of the
    others with its fingerprint, else null. Repeated rows stay repeated.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    printed = store_step(
        docs.select(F.col(id_col).cast("long").alias("id"), prints_of(text_col).alias("print"))
    )
    distinct = store_step(printed.dropna(subset=["id"]).groupBy("print").agg(F.min("id").alias("id")))
    components = connected_components(linked_pairs(distinct))
    named = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component")
    )
    return printed.join(named, "print", "left").select("id", "print", "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
