"""Rows that the sample tables don't have: repeated and missing ids, signs that are no letters, large numbers."""

import pytest

from panelkit.llm import language, licenses, quality, top_k
from panelkit.llm.filters import probably_in


def test_large_ids_stay_exact_beside_null_ones(spark):
    rows = [(9007199254740993, "This file is released under the MIT License."), (None, "nothing here")]
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.id for r in found.collect()} == {9007199254740993, None}


def test_samples_stay_bounded_when_ids_repeat(spark, monkeypatch):
    texts = [(None, f"made up text number {k} in words", "en" if k % 2 else "de") for k in range(1500)]
    seen = []
    monkeypatch.setattr(language, "fit", lambda x, names: seen.append(len(x)))
    language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"), max_rows=100)
    assert 20 < seen[0] <= 200
    docs = spark.createDataFrame([(1, f"text {k}") for k in range(500)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "fit", lambda examples: len(list(examples)))
    assert quality.train(docs, labels, max_rows=5) == 5


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(k, "the quiet house", "en") for k in range(9)] + [(9, "das alte Haus", "de")],
                                 "doc_id long, text string, lang string")
    model = language.train(docs)
    odd = spark.createDataFrame([("½ ² ①",), ("",), (None,), ("_ 12",)], "text string")
    assert {r.f.lang_pred for r in odd.select(model.identify("text").alias("f")).collect()} == {"und"}


def test_large_components(spark):
    rows = [(0, [1e7, 1.0]), (1, [20.0, -3.0]), (2, [-10.0, 0.5])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), query_every=50)
    product = {i: sum(int(256 * a) * int(256 * b) for a, b in zip(rows[0][1], v, strict=True)) for i, v in rows[1:]}
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, product[1]), (2, product[2])]


@pytest.mark.parametrize("kind", ["int", "long"])
def test_filter_lists_every_key(spark, kind):
    rows = spark.range(3000).selectExpr("id", "id AS listed_before")
    keys = spark.range(0, 3000, 7).selectExpr(f"CAST(id AS {kind}) AS id")
    listed = {r.id for r in probably_in(rows, keys, ["id"]).where("listed").collect()}
    assert set(range(0, 3000, 7)) <= listed and len(listed) < 440
