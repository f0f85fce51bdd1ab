"""Periodic runs against a search through all periods."""

import random

import numpy as np
import pytest

from panelkit.llm.periodic import collapse_runs, find_runs


def brute_force(words, min_words=12):
    """Every (start, length, period), found by trying each period at each word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words, runs):
    drop = {k for a, n, p in runs for k in range(a + p, a + n)}
    return " ".join(w for k, w in enumerate(words) if k not in drop)


def made_up(draw):
    """A random sequence with repeats inside repeats."""
    words = draw.choices("abc"[: draw.randrange(1, 4)], k=draw.randrange(1, 12))
    for _ in range(draw.randrange(6)):
        a = draw.randrange(len(words))
        part = words[a : a + draw.randrange(1, 30)] * draw.randrange(1, 5)
        words = words[: draw.randrange(len(words) + 1)] + part + draw.choices("abcd", k=draw.randrange(4))
        words = words[:300] or ["a"]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_all_runs_are_found(seed):
    draw = random.Random(seed)
    for _ in range(400):
        words = made_up(draw)
        codes = np.array([ord(w) for w in words], np.uint64)
        for shortest in (12, 5):
            found = list(zip(*(v.tolist() for v in find_runs(codes, shortest)), strict=True))
            assert found == brute_force(words, shortest), "".join(words)


def test_whole_texts_with_odd_rows(spark):
    draw = random.Random(1)
    rows = [(k, " ".join(made_up(draw))) for k in range(200)]
    rows += [(None, "x y " * 20), (7, "x\u0085y " * 9 + "\n\t é " * 20), (7, "word " * 30_000), (8, ""), (9, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, found int").repartition(3)
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 5000 else [(0, len(words), 1)]
        expected.append((doc_id, runs, collapsed(words, runs)))
    found = [(r.id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
