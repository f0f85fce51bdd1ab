"""Held-out accuracy and odd rows of the quality, toxicity and language models, on small made-up texts."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from panelkit.llm import language, quality, toxicity
from panelkit.llm.text import char_blocks, id_remainder, ngram_hashes

# Invented words; "blarg" and "zonk" stand for insults.
PLAIN = "river stone walks under evening light while seven quiet birds follow their mother home".split()
RUDE = ["blarg", "zonk"]
WORDS = {
    "en": "the and of with that which there thing where would".split(),
    "de": "der und nicht auch eine schon noch zwischen durch werden".split(),
    "fr": "les une dans avec sont cette leurs aussi pour même".split(),
    "es": "los una para pero como esta muy también años donde".split(),
}
ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "123 456"), (9005, "word " * 30000), (None, "river stone")]


def sentences(rng, words, n):
    return " ".join(rng.choice(words, n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(4)
    docs, labels = [], []
    for i in range(900):
        words = PLAIN + RUDE if i % 5 == 0 else PLAIN
        text = sentences(rng, words, int(rng.integers(20, 90)))
        if i % 4 == 1:
            text = " ### ".join(text.split())
        docs.append((i, text, "x", 0.0))
        labels.append((i, int(i % 4 != 1), int(i % 5 == 0)))
    labels += [(5, None, None), (None, 1, 0), (7777, 1, 1)]
    docs += [(k, t, None, 0.0) for k, t in ODD] + docs[:3]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, label string, score double"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


@pytest.mark.parametrize(("module", "target", "least"), [(quality, "quality", 0.97), (toxicity, "toxic", 0.95)])
def test_held_out_accuracy(corpus, module, target, least):
    docs, labels = corpus
    model = module.train(docs, labels.where(id_remainder("doc_id", 4) != 2))
    found = docs.select("doc_id", "text", model.score("text").alias("p")).collect()
    assert len(found) == docs.count() and all(0 <= r["p"] <= 1 for r in found)
    truth = {r["doc_id"]: r[target] for r in labels.where(id_remainder("doc_id", 4) == 2).collect()}
    right = [(r["p"] >= 0.5) == bool(truth[r["doc_id"]]) for r in found if truth.get(r["doc_id"]) is not None]
    assert len(right) > 150 and np.mean(right) >= least


@pytest.mark.parametrize("module", [quality, toxicity])
def test_without_labels_or_documents(corpus, module):
    docs, labels = corpus
    for model in (module.train(docs, labels.limit(0)), module.train(docs.limit(0), labels)):
        scores = {r[0] for r in docs.select(model.score("text")).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_every_labelled_text_is_counted(spark):
    # Invented insults: "blarg" stands only in texts whose ids have the largest hashes.
    rows = spark.range(40_000).withColumn("late", F.xxhash64("id") > 1 << 62)
    insult = F.when(F.col("late"), "blarg blarg").when(F.col("id") % 5 == 0, "zonk zonk")
    docs = rows.select(F.col("id").alias("doc_id"), F.coalesce(insult, F.lit("river stone")).alias("text"))
    labels = docs.select("doc_id", (F.col("text") != "river stone").cast("int").alias("toxic"))
    early, late = toxicity.train(docs, labels).evidence(["zonk zonk zonk", "blarg blarg blarg"])[:, 0]
    assert early > 1 and late > 1


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    rows = [(i, sentences(rng, WORDS[k], 12), k, 0) for i in range(150) for k in WORDS]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    rows += [(k, t, None, 0) for k, t in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.train(docs.where(id_remainder("doc_id", 3) != 1))
    found = docs.select("doc_id", "text", "lang", model.identify("text").alias("f"), id_remainder("doc_id", 3).alias("r")).collect()
    held = [r["f"]["lang_pred"] == r["lang"] for r in found if r["lang"] and r["r"] == 1]
    assert len(held) > 150 and np.mean(held) > 0.97
    unknown = {r["doc_id"] for r in found if r["f"]["lang_pred"] == "und"}
    assert unknown == {9001, 9002, 9003, 9004}
    assert all(0 <= r["f"]["score"] <= 1 for r in found)
    nothing = language.train(docs.limit(0))
    assert {r[0] for r in docs.select(nothing.identify("text")["lang_pred"]).collect()} == {"und"}


def test_ngrams_stay_within_their_text():
    texts = ["abcdef", None, "", "ABCDEF" * 3]
    seen = []
    for rows, codes, starts, ends in char_blocks(texts, 10):
        grams = ngram_hashes(codes, 3, 12)
        seen += [grams[a + 2 : b].tolist() for a, b in zip(starts, ends, strict=True)]
        assert rows.stop - rows.start == len(starts)
    assert [len(s) for s in seen] == [4, 0, 0, 16]
    assert seen[0] == seen[3][:4]
