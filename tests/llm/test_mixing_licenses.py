"""Raking against a plain loop, sampled shares, and license notices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm.licenses import NOTICES, NoticeIndex, license_matches, word_pairs
from panelkit.llm.mixing import TOPICS, flattened_targets, mix, rake, topic_of

CELLS = [("a", "en", "x", 900), ("a", "de", "x", 50), ("b", "en", "y", 30), ("b", "de", "x", 5), ("c", "en", "x", 10), ("c", "de", "y", 7)]


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame(CELLS, "source string, lang string, topic string, tokens long")
    targets = {r[:2]: r[2] for r in map(tuple, flattened_targets(cells, 0.6).collect())}
    weight = np.array([c[3] for c in CELLS], float)
    for _ in range(2000):
        for at, name in enumerate(("source", "lang", "topic")):
            for value in {c[at] for c in CELLS}:
                inside = np.array([c[at] == value for c in CELLS])
                weight[inside] *= targets[name, value] / weight[inside].sum()
    found = {tuple(r[:3]): r["weight"] for r in rake(cells, flattened_targets(cells, 0.6), 1e-7).collect()}
    assert np.allclose([found[c[:3]] for c in CELLS], weight, atol=1e-5)


def test_contradicting_targets_leave_a_gap(spark):
    cells = spark.createDataFrame([("a", "en", "x", 5), ("b", "de", "x", 5)], "source string, lang string, topic string, tokens long")
    targets = spark.createDataFrame(
        [("source", "a", 0.9), ("source", "b", 0.1), ("lang", "en", 0.1), ("lang", "de", 0.9), ("topic", "x", 1.0)],
        "dimension string, value string, share double",
    )
    found = rake(cells, targets).collect()
    assert sum(r["weight"] for r in found) == pytest.approx(1) and max(r["gap"] for r in found) > 0.5


def test_sample_flattens_the_sources(spark):
    rows = [(i, f"word{i} " * 20, "en", "big" if i % 10 else "small", "m") for i in range(4000)]
    rows += [(None, None, None, None, None), (5000, "", "en", "big", None)] + rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix string")
    kept = mix(docs, power=0.5, keep=0.3).cache()
    assert kept.columns == ["doc_id", "text", "lang", "source", "mix"]
    sizes = {r["source"]: r["count"] for r in kept.groupBy("source").count().collect()}
    assert 2.3 < sizes["big"] / sizes["small"] < 3.9
    assert kept.where("mix.probability <= 0 or mix.probability > 1").isEmpty()
    assert mix(docs.limit(0)).count() == 0


def test_topics(spark):
    texts = [(None, "general"), ("plain", "general"), ("Copyright and no WARRANTY, version 2", "legal"), ("mail a@b", "contact"), ("software token", "technical"), ("phone license", "contact")]
    found = spark.createDataFrame(texts, "text string, topic string").select("topic", topic_of("text", TOPICS).alias("t"))
    assert found.where(F.col("t") != F.col("topic")).isEmpty()


def test_license_notices(spark):
    noise = "Some words before.\n"
    rows = [(i, f"{noise}{texts[-1]}\nand after", name) for i, (name, texts) in enumerate(NOTICES.items())]
    rows += [(50, noise + "Licensed  under the APACHE license version 2.0", "Apache-2.0"), (51, "licensed", None), (55, noise + "Licensed\tunder\tthe\tApache\tLicense,\tVersion\t2.0", "Apache-2.0"), (52, None, None), (53, "", None), (None, "no notice here at all", None)]
    long_one = NOTICES["MIT"][1].split()
    rows += [(54, "x\n\n" + "\n".join(" ".join(long_one[k : k + 6]) for k in range(0, len(long_one), 6)) + "\n\ny", "MIT")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = sorted(((r["id"], r["license"]) for r in license_matches(docs).collect()), key=str)
    assert found == sorted(((r[0], r[2]) for r in rows), key=str)
    assert word_pairs("One") == {("one", "")} and word_pairs("") == set()
    assert license_matches(docs.limit(0)).count() == 0


def test_notices_within_longer_passages():
    index = NoticeIndex(NOTICES, 0.8)
    inside = "This tool reads tables. Released under the MIT License. See the manual for details."
    assert set(index.scan(inside)) == {"MIT"}
    both = "Code: released under the MIT License. Texts: licensed under CC BY 4.0. Ask us for more."
    assert set(index.scan(both)) == {"MIT", "CC-BY-4.0"}
    assert set(index.scan("some other words " * 500 + both + " and more of them" * 500)) == {"MIT", "CC-BY-4.0"}
    assert set(NoticeIndex({"own": ("Freeware",)}, 0.8).scan("all of it is freeware")) == {"own"}
    assert NoticeIndex({}, 0.8).scan(both) == {}


def test_whole_texts_and_versions():
    index = NoticeIndex(NOTICES, 0.8)
    for name, texts in NOTICES.items():
        for text in texts:
            assert set(index.scan(f"Some words before. {text} And after.")) == {name}, text[:80]
    header = NOTICES["Apache-2.0"][2].split()
    comment = "\n".join("# " + " ".join(header[k : k + 9]) for k in range(0, len(header), 9))
    assert set(index.scan(f"#!/bin/sh\n{comment}\nexit 0")) == {"Apache-2.0"}
    second = NOTICES["GPL-3.0"][1].replace("version 3", "version 2")
    assert set(index.scan(second)) == {"GPL-2.0"}
    assert set(index.scan(f"{second}\n\n{NOTICES['MIT'][-1]}")) == {"GPL-2.0", "MIT"}
