"""Removal of repeated passages against a search through all earlier windows."""

import hashlib
import random

import pytest

from panelkit.llm import passages


def brute_force(rows, size):
    """Expected (id, n_words, n_removed, kept) of rows with different ids."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        drop = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                drop |= set(range(k, k + size))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in drop)
        out.append((doc_id, len(words), len(drop), kept.decode(), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("size,letters", [(3, "ab"), (5, "abc"), (20, "ab")])
def test_equals_a_search_through_all_windows(spark, size, letters):
    draw = random.Random(size)
    rows = [(i, " ".join(draw.choices(letters, k=draw.randrange(60)))) for i in range(-40, 40)]
    shared = " ".join(draw.choices("uvwxyz", k=50))  # made-up passage that many texts share
    rows += [(100 + i, f"{i} start {shared}\t\n{i} end") for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (None, shared), (203, "é\u0085 ü " * 30), (204, "long " * 20_000)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = passages.remove_repeats(docs, words=size)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, size)


def test_repeated_ids_and_clashing_columns(spark):
    passage = " ".join(map(str, range(30)))
    rows = [(1, passage, 7), (1, passage, 8), (1, "x " + passage, 9), (None, passage, 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sum int")
    found = sorted((r.id is None, r.n_words, r.n_removed) for r in passages.remove_repeats(docs).collect())
    # Both copies count as one document, so either they or the longer text come first.
    first, second = ((30, 0), (31, 30)), ((30, 30), (31, 0))
    assert [f[1:] for f in found[:3]] in ([first[0], first[0], first[1]], [second[0], second[0], second[1]])
    assert found[3:] == [(True, 0, 0), (True, 30, 30)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(docs).collect() == []
