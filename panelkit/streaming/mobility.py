"""Structured Streaming jobs over mobility report rows.

Rows arrive as Parquet files in a folder, in any batches and any order; rows
of old dates may come after newer ones. Each job keeps its progress and state
in a checkpoint folder, so a stopped query resumes where it left off.

Sinks are append-only and never rewrite earlier output:

* aggregates in update mode go through ``foreachBatch``, each micro-batch's
  changed keys appended with the batch id; the readers keep each key's row of
  the highest batch id, so a batch replayed after a restart changes nothing;
* de-duplicated rows are compared with those already written, so the output
  itself is the only record of what was seen, also for a batch that is replayed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelkit.functions.measures import composite_index
from panelkit.session import ship_by_value
from panelkit.sources.readers import table_path
from panelkit.sources.schemas import MOBILITY_MEASURES, MOBILITY_REPORT
from panelkit.sources.tables import newest_per_key

ship_by_value(__name__)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def mobility_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Mobility report rows streamed from the Parquet files of ``folder``, declared schema."""
    reader = spark.readStream.schema(MOBILITY_REPORT)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _use_large_state(spark: SparkSession) -> None:
    # State that grows with the data belongs in RocksDB on local disk rather
    # than in executor memory.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _append_with_batch_id(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    return write


def _latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    return newest_per_key(spark.read.parquet(sink), keys, "_batch")


def start_country_day(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per country code and day the sum and count of row indexes (update mode)."""
    agg = rows.groupBy(F.col("country_region_code").alias("CC"), F.col("date").alias("Date")).agg(
        F.sum(composite_index(MOBILITY_MEASURES)).alias("index_sum"),
        F.count(composite_index(MOBILITY_MEASURES)).alias("index_count"),
    )
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_with_batch_id(sink))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_country_day(spark: SparkSession, sink: str) -> DataFrame:
    """The current country-day index: mean of the non-NULL row indexes, NULL if none."""
    latest = _latest_per_key(spark, sink, ["CC", "Date"])
    return latest.select(
        "CC", "Date",
        F.when(F.col("index_count") > 0, F.col("index_sum") / F.col("index_count")).alias("mobility"),
    )


def _append_unseen(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows of one place resemble each other, so they take little room when they travel together.
        rows = batch.repartition("place_id").distinct()
        try:
            seen = read_dedup(batch.sparkSession, sink)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            first, last = batch.agg(F.min("date"), F.max("date")).first()
            rows = rows.subtract(seen.where(F.col("date").between(first, last) | F.col("date").isNull()))
        rows.write.mode("append").parquet(sink)

    return write


def start_dedup(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write every distinct report row once (NULLs compare equal) to a folder of Parquet files."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_append_unseen(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dedup(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct rows written so far."""
    return spark.read.schema(MOBILITY_REPORT).parquet(sink)


LATEST_SCHEMA = "place_id string, latest_date date, index_sum double, index_count long, rows_seen long"
LATEST_STATE = "latest_date date, index_sum double, index_count long, rows_seen long"


def _advance_latest(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a place's new rows into its state: latest date, index sum and count there, rows seen."""
    if state.exists:
        latest, total, count, seen = state.get
    else:
        latest, total, count, seen = None, 0.0, 0, 0
    for pdf in batches:
        seen += len(pdf)
        top = pdf["date"].max()
        on_top = pdf[pdf["date"] == top]["_index"].dropna()
        if latest is None or top > latest:
            latest, total, count = top, float(on_top.sum()), int(len(on_top))
        elif top == latest:
            total, count = total + float(on_top.sum()), count + int(len(on_top))
    state.update((latest, total, count, seen))
    yield pd.DataFrame(
        {"place_id": [key[0]], "latest_date": [latest], "index_sum": [total],
         "index_count": [count], "rows_seen": [seen]}
    )


def start_latest(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per place its latest reported date and the index of its rows on that date."""
    _use_large_state(rows.sparkSession)
    slim = rows.select("place_id", "date", composite_index(MOBILITY_MEASURES).alias("_index"))
    updates = slim.groupBy("place_id").applyInPandasWithState(
        _advance_latest, LATEST_SCHEMA, LATEST_STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_with_batch_id(sink))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """Per place: latest date, mean non-NULL index on that date (NULL if none), rows seen."""
    latest = _latest_per_key(spark, sink, ["place_id"])
    return latest.select(
        "place_id", "latest_date",
        F.when(F.col("index_count") > 0, F.col("index_sum") / F.col("index_count")).alias("index"),
        "rows_seen",
    )


def _run_to_end(spark: SparkSession, data_dir: str, name: str, start, read) -> DataFrame:
    from panelkit.session import workspace

    base = workspace(spark).new_path("streams", name)
    path = table_path(data_dir, "mobility_report")
    # A stream reads folders only: a table in one file is picked out of its folder by name.
    name = path.rsplit("/", 1)[-1]
    files = spark.read.schema(MOBILITY_REPORT).parquet(path).inputFiles()
    if [f.rsplit("/", 1)[-1] for f in files] == [name]:
        rows = mobility_stream(spark, data_dir, file_glob=name)
    else:
        rows = mobility_stream(spark, path)
    query = start(rows, f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return read(spark, f"{base}/sink")


def mobility_stream_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report of ``data_dir`` to its end and return the country-day index."""
    return _run_to_end(spark, data_dir, "mobility_stream_country_day", start_country_day, read_country_day)


def mobility_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report of ``data_dir`` to its end and return its distinct rows."""
    return _run_to_end(spark, data_dir, "mobility_stream_dedup", start_dedup, read_dedup)


def mobility_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report of ``data_dir`` to its end and return each place's latest state."""
    return _run_to_end(spark, data_dir, "mobility_stream_latest", start_latest, read_latest)
