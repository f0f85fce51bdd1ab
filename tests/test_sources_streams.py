"""CSV exchange files, the keyed upsert table and the mobility streams across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelkit.plans.mobility import build_country_day_mobility
from panelkit.sources.readers import csv_scan, csv_sink, read_mobility_report
from panelkit.sources.tables import KeyedTable
from panelkit.streaming import mobility as streams


def test_csv_scan_drops_malformed_rows_under_any_projection(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\nNA,1,2\nshort,1\nlong,1,2,3\n,5,6\n")
    df = csv_scan(spark, path)
    assert df.count() == 2
    assert df.select("a").count() == 2
    assert [r.a for r in df.collect()] == ["NA", None]


def test_csv_sink_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    csv_sink(df, f"{folder}/out")
    back = csv_scan(spark, f"{folder}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_keyed_table_upserts_idempotently(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", ["k", "d"])
    first = spark.createDataFrame([("a", 1, 10), ("b", 1, 20), (None, 1, 30)], "k string, d int, v int")
    table.merge(first)
    update = spark.createDataFrame([("a", 1, 11), (None, 1, 31)], "k string, d int, v int")
    table.merge(update)
    table.merge(update)
    want = sorted([("a", 1, 11), ("b", 1, 20), (None, 1, 31)], key=str)
    assert sorted(table.read().collect(), key=str) == want
    table.compact()
    assert sorted(table.read().collect(), key=str) == want
    table.merge(spark.createDataFrame([("b", 1, 21)], "k string, d int, v int"))
    assert sorted(table.read().collect(), key=str) == sorted([("a", 1, 11), ("b", 1, 21), (None, 1, 31)], key=str)


def _chunks(spark, sf0001, folder, parts):
    report = read_mobility_report(spark, sf0001)
    # Late rows: the files are cut by hash, so every file mixes old and new dates.
    bucket = F.pmod(F.xxhash64("place_id", "date"), F.lit(parts))
    for i in range(parts):
        report.where(bucket == i).write.parquet(f"{folder}/in/part{i}")
    return report


def test_streams_survive_a_restart(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    report = _chunks(spark, sf0001, folder, 3)
    src = f"{folder}/src"
    os.makedirs(src)
    queries = [
        ("cd", streams.start_country_day, streams.read_country_day),
        ("dd", streams.start_dedup, streams.read_dedup),
        ("lt", streams.start_latest, streams.read_latest),
    ]
    for step in range(3):
        for name in os.listdir(f"{folder}/in/part{step}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/in/part{step}/{name}", f"{src}/s{step}-{name}")
        for key, start, _ in queries:
            rows = streams.mobility_stream(spark, src, max_files_per_trigger=1)
            start(rows, f"{folder}/{key}/sink", f"{folder}/{key}/ck").awaitTermination()
        # A second run over the same checkpoints with no new files changes nothing.
        for key, start, _ in queries:
            rows = streams.mobility_stream(spark, src)
            start(rows, f"{folder}/{key}/sink", f"{folder}/{key}/ck").awaitTermination()

    got = streams.read_country_day(spark, f"{folder}/cd/sink")
    want = build_country_day_mobility(report)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    dedup = streams.read_dedup(spark, f"{folder}/dd/sink")
    assert dedup.count() == report.distinct().count()
    assert dedup.exceptAll(report.distinct()).count() == 0

    latest = streams.read_latest(spark, f"{folder}/lt/sink")
    index = streams.composite_index(streams.MOBILITY_MEASURES)
    top = report.groupBy("place_id").agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("rows_seen"))
    on_top = report.join(top.select("place_id", F.col("latest_date").alias("date")), ["place_id", "date"]).groupBy(
        "place_id").agg(F.avg(index).alias("index"))
    want_latest = top.join(on_top, "place_id").select("place_id", "latest_date", "index", "rows_seen")
    assert latest.exceptAll(want_latest).count() == 0 and want_latest.exceptAll(latest).count() == 0


def test_distinct_rows_are_remembered_by_the_output_alone(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    report = read_mobility_report(spark, sf0001).limit(300)
    for _ in range(2):  # the same rows arrive again after a restart
        report.coalesce(1).write.mode("append").parquet(f"{folder}/src")
        rows = streams.mobility_stream(spark, f"{folder}/src")
        streams.start_dedup(rows, f"{folder}/sink", f"{folder}/ck").awaitTermination()
    found = streams.read_dedup(spark, f"{folder}/sink")
    assert sorted(map(str, found.collect())) == sorted(map(str, report.distinct().collect()))
    assert not os.path.exists(f"{folder}/ck/state")
