"""Prepares a document corpus for language-model training in five stages.

Poor and toxic documents go, one of each group of near-duplicates stays, the
rest is mixed to flatter shares of source, language and topic, and what stays
is encoded as token ids. ``run`` stores each stage before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import byte_bpe, mixing, quality, simhash, toxicity
from panelkit.session import store_step
from panelkit.sources.readers import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts.

    Each row gets a ``row_key`` of its own, as ids can be null or repeated.
    """
    labels = quality.learnable(spark.read.parquet(table_path(sf_dir, "labels")))
    good = docs.where(quality.train(docs, labels).score("text") >= 0.7)
    return good.withColumn("row_key", F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models find ordinary."""
    labels = quality.learnable(spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.train(docs, labels).score("text") < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest (doc_id, row_key) of each near-duplicate group, null ids last.

    ``docs`` must be stored, so that the keys of its rows stay the same.
    """
    groups = simhash.near_duplicates(docs, "row_key").select(F.col("id").alias("row_key"), "component")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = docs.select("doc_id", "row_key").join(groups, "row_key").groupBy("component").agg(F.min(rank).alias("first"))
    return docs.join(first.select("first.row_key"), "row_key", "left_semi").drop("row_key")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flatter token shares of source, language and topic."""
    return mixing.mix(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    bpe = byte_bpe.ByteBpe.from_file(path)
    coded = docs.select("doc_id", "text", "lang", "source", bpe.round_trip("text").alias("coded"))
    return coded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir))
    return docs
