"""Fingerprints, links and components against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.simhash import fingerprint, linked_pairs, near_duplicates


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(edges, nodes):
    label = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in edges:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "one", "One two", "A b c d", "a b c d e É é\x1fx", "x " * 500, "a  b\tc\nd e f g"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_all_pairs_within_four_bits_are_linked_once(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    prints = set(base.tolist()) | {0, -1, 1, 15, 31}
    for value in base[:40]:
        for flips in range(1, 7):
            for _ in range(4):
                bits = rng.choice(64, flips, replace=False)
                word = int(value) & (2**64 - 1)
                for b in bits:
                    word ^= 1 << int(b)
                prints.add(word - (1 << 64) if word >> 63 else word)
    prints = sorted(prints)
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, id long")
    found = sorted((r.a, r.b) for r in linked_pairs(frame).collect())
    expected = [
        (i, j)
        for i in range(len(prints))
        for j in range(i + 1, len(prints))
        if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4
    ]
    assert len(expected) > 300 and found == expected


def test_meeting_places_are_not_broadcast(spark, tmp_path):
    prints = spark.range(1000).select(F.xxhash64("id").alias("print"), "id")
    prints.write.parquet(str(tmp_path / "prints"))
    plan = linked_pairs(spark.read.parquet(str(tmp_path / "prints")))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_long_chains_and_stars(spark):
    rng = np.random.default_rng(2)
    chain = [(int(a), int(b)) for a, b in zip(*(lambda p: (p[:-1], p[1:]))(rng.permutation(60)), strict=True)]
    edges = chain + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 200), (300, 300)]
    nodes = {n for e in edges for n in e}
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == plain_components(edges, nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_documents(spark):
    # Made-up word lists; the second of each pair changes one word.
    rng = np.random.default_rng(3)
    rows = []
    for k in range(12):
        words = [f"w{x}" for x in rng.integers(0, 5000, 400)]
        rows += [(10 * k + 1, " ".join(words)), (10 * k + 5, " ".join([*words[:-1], "new"]))]
    rows += [(900, ""), (901, None), (902, " \t"), (None, rows[0][1]), (None, "alone here"), (1, rows[0][1])]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, print int, component string")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    prints = {}
    for doc_id, text in rows:
        if doc_id is not None:
            p = plain_fingerprint(text)
            prints[p] = min(doc_id, prints.get(p, doc_id))
    edges = [
        (prints[p], prints[q])
        for p in prints
        for q in prints
        if p != q and ((p ^ q) & (2**64 - 1)).bit_count() <= 4
    ]
    label = plain_components(edges, prints.values())
    expected = [(i, plain_fingerprint(t), label.get(prints.get(plain_fingerprint(t)))) for i, t in rows]
    assert edges and found == sorted(expected, key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
