"""Vector links against brute force; recall of the collision count."""

import math

import numpy as np
from tests.llm.test_simhash import plain_components

from panelkit.llm.vector_dedup import calibrated_count, near_duplicate_vectors


def test_links_and_components(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 64))
    near = np.repeat(base, 12, axis=0) + rng.normal(size=(720, 64)) * rng.choice([0.1, 0.25, 0.3], (720, 1))
    x = np.concatenate([near, rng.normal(size=(500, 64))]).astype(np.float32)
    labels = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k), "x", 0) for i, (v, k) in enumerate(zip(x, labels, strict=True))]
    rows += [(5000 + i, *rows[i][1:]) for i in range(5)]
    odd = [None, [math.nan] * 64, [0.0] * 64, [math.inf] * 64, [None] * 64, []]
    rows += [(6000 + i, v, 1, "x", 0) for i, v in enumerate(odd)] + [(7000, rows[0][1], None, "x", 0), (None, rows[0][1], 1, "x", 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string, n_links int")
    found = {r["id"]: (r["n_links"], r["component"]) for r in near_duplicate_vectors(frame).collect()}
    assert len(found) == len(rows)

    usable = [r for r in rows if r[0] is not None and (r[0] < 6000)]
    ids = np.array([r[0] for r in usable])
    v = np.array([r[1] for r in usable], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    same = np.array([r[2] for r in usable])
    linked = (v @ v.T >= 0.93) & (same[:, None] == same[None, :])
    np.fill_diagonal(linked, False)
    degree = dict(zip(ids.tolist(), linked.sum(axis=1).tolist(), strict=True))
    total = sum(degree.values())
    assert total > 1000
    assert all(found[i][0] <= n for i, n in degree.items())
    assert sum(found[i][0] for i in degree) >= 0.97 * total
    label = plain_components([(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(linked), strict=True)], ids.tolist())
    assert np.mean([found[i][1] == label[i] for i in degree]) > 0.98
    assert all(found[i] == (0, i) for i in (*range(6000, 6006), 7000, None))
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_calibrated_count_grows_with_similarity():
    assert 1 <= calibrated_count(64, 0.8) < calibrated_count(64, 0.99)
