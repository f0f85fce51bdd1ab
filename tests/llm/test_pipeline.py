"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from panelkit.session import store_step


def test_one_row_of_each_near_duplicate_group_stays(spark):
    texts = {
        "a": "seven quiet birds follow their mother home under evening light",
        "b": "a table of numbers that nobody has ever read from end to end",
        "c": "the ferry leaves at noon unless the wind turns to the north",
    }
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame([(i, texts[t]) for i, t in rows], "doc_id long, text string")
    docs = store_step(docs.withColumn("row_key", F.monotonically_increasing_id()))
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, texts["a"]), (2, texts["b"]), (None, texts["c"])], key=str
    )
