"""The Merkle manifest against a plain construction, level by level."""

import hashlib
import random

import numpy as np
import pytest

from panelkit.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and the siblings of each leaf by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[k : k + 16])) for k in range(0, len(below), 16)])
    siblings = []
    for place in range(len(leaves)):
        own = []
        for level in levels[:-1]:
            first = place - place % 16
            own.append((level[first:place], level[place + 1 : first + 16]))
            place //= 16
        siblings.append(own)
    return levels[-1][0], siblings


def expected(rows):
    """(id, leaf, subroot, root, proof, folded root, verified) of (id, source, leaf, copy) rows."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, *r[2:])) for s in sources]
    trees = [plain_tree([r[2] for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    out = []
    for group, (subroot, siblings), upper in zip(groups, trees, above, strict=True):
        for (row_id, _, leaf, copy), own in zip(group, siblings, strict=True):
            folded = copy
            for left, right in own + upper:
                folded = sha("".join([*left, folded, *right]))
            proof = sha("".join("".join([*left, *right]) for left, right in own + upper))
            out.append((row_id, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", range(5))
def test_layout_gives_every_node_its_own_address(height):
    places = merkle.addresses(height)
    assert [len(p) for p in places] == [16**k for k in range(height, -1, -1)]
    assert np.array_equal(np.sort(np.concatenate(places)), np.arange(sum(map(len, places))))
    assert places[-1][0] == 0


def test_manifest_equals_the_plain_construction(spark):
    draw = random.Random(3)
    sizes = {"large": 4500, "é": 257, None: 256, "": 17, "-": 16, "one": 1} | {f"s{k}": 2 for k in range(20)}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            row_id = draw.choice([None, *range(3 * size)])
            leaf = sha(f"{source} {row_id} {draw.randrange(5)}")
            rows.append((row_id, source, leaf, leaf if draw.random() < 0.8 else sha("changed")))
    draw.shuffle(rows)
    data = spark.createDataFrame(rows, "doc_id long, source string, leaf string, copy string").repartition(4)
    found = merkle.audit(data, "doc_id", "source", "leaf", "copy")
    assert found.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_row_digest_and_small_tables(spark):
    schema = "doc_id long, source string, tree int"
    one = spark.createDataFrame([(1, None, 3)], schema).withColumn("leaf", merkle.row_digest("doc_id", "source"))
    leaf = sha("1:1-")
    found = merkle.audit(one, "doc_id", "source", "leaf", "leaf").collect()
    assert list(map(tuple, found)) == [(1, leaf, leaf, leaf, sha(""), leaf, True)]
    assert merkle.audit(one.where("false"), "doc_id", "source", "leaf", "leaf").collect() == []
