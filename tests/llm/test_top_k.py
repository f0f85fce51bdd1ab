"""Top-k search against a plain sort of all inner products."""

import math

import numpy as np

from panelkit.llm.top_k import BitSlices, top_k


def plain_top(vectors, query_id, k):
    query = vectors[query_id]
    scores = [(-int(query @ v), i) for i, v in vectors.items() if i != query_id]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_block_search_with_ties_and_signs():
    rng = np.random.default_rng(5)
    for size, width in ((1, 3), (63, 4), (200, 8), (130, 1)):
        values = rng.integers(-4, 4, (size, width)) * rng.choice([1, 60])
        vectors = dict(zip(rng.permutation(1000)[:size].tolist(), values, strict=True))
        index = BitSlices(np.array(list(vectors)), values)
        for query_id in [*list(vectors)[:20]]:
            ids, scores = index.search(query_id, vectors[query_id], 5)
            found = sorted(zip(ids.tolist(), scores.tolist(), strict=True), key=lambda r: (-r[1], r[0]))
            assert found == plain_top(vectors, query_id, 5)
    zero = BitSlices(np.arange(4), np.zeros((4, 2), int))
    assert zero.search(0, np.zeros(2, int), 2)[0].tolist() == [1, 2]


def test_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=6).round(2).tolist(), "x", 1) for i in range(300)]
    rows += [(1000, None, "x", 1), (1050, [math.nan] * 6, "x", 1), (1100, [math.inf] * 6, "x", 1), (1150, [None] * 6, "x", 1)]
    rows += [(None, [1.0] * 6, "x", 1), (1200, [], None, 1), rows[50], rows[50], rows[7]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, query_id string, score int")
    vectors = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = np.floor(np.float32(v).astype(float) * 256).astype(int)
    found = [tuple(r) for r in top_k(frame, query_every=50).collect()]
    expected = [
        (q, rank, i, score)
        for q in vectors
        if q % 50 == 0
        for rank, (i, score) in enumerate(plain_top(vectors, q, 5), 1)
    ]
    assert sorted(found) == sorted(expected)
    assert top_k(frame.limit(0), query_every=50).count() == 0
    assert top_k(frame.where("vec_id in (50, 51)"), query_every=50).collect()[0]["vec_id"] == 51
