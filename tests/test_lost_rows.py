"""Results stay whole and defined: split tables, replaced sources, odd radii, constant columns."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelkit.operators.joins import distance_join
from panelkit.operators.models import least_squares, poisson_regression, regression_metrics
from panelkit.operators.stats import pearson_entries
from panelkit.plans import mobility, panel
from panelkit.streaming import mobility as streams


def _linked(source: str, *, leave_out: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(source):
        if name != f"{leave_out}.parquet":
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    return folder


def test_stream_reads_a_report_of_several_files(spark, sf0001):
    folder = _linked(sf0001, leave_out="mobility_report")
    spark.read.parquet(f"{sf0001}/mobility_report.parquet").repartition(3).write.parquet(f"{folder}/mobility_report.parquet")
    found = streams.mobility_stream_country_day(spark, folder)
    expected = mobility.country_day_mobility(spark, sf0001)
    assert found.count() == expected.count() > 0
    totals = [d.agg(F.count("*"), F.count(d.columns[-1])).first() for d in (found, expected)]
    assert totals[0] == totals[1]


def test_panel_follows_a_replaced_series(spark, sf0001):
    folder = _linked(sf0001, leave_out="confirmed_series")
    series = spark.read.parquet(f"{sf0001}/confirmed_series.parquet")
    series.write.parquet(f"{folder}/confirmed_series.parquet")
    panel.series_long(spark, folder).count()
    before = panel.master_table(spark, folder).agg(F.sum("Confirmed")).first()[0]
    series.where(F.crc32("Country_Region") % 2 == 0).write.mode("overwrite").parquet(f"{folder}/confirmed_series.parquet")
    spark.catalog.refreshByPath(folder)
    after = panel.master_table(spark, folder).agg(F.sum("Confirmed")).first()[0]
    assert 0 < after < before


def test_distance_join_with_a_fractional_radius(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 5.9 / 111.195)], "id long, lat double, lon double")
    for radius in (5.5, 6):
        assert distance_join(points, "id", "lat", "lon", radius).count() == 2


def test_constant_columns_have_no_statistics(spark):
    rows = spark.range(0, 98, 1, 7).select(
        F.lit(0.1).alias("c"), F.rand(3).alias("x"), F.rand(4).alias("y"), F.lit("g").alias("g")
    )
    entries = [((), a, b, a, b) for a in "cx" for b in "cx"]
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in pearson_entries(rows, entries, (), []).collect()}
    assert found["x", "x"] == 1.0 and found["c", "c"] is found["c", "x"] is found["x", "c"] is None
    assert least_squares(rows, ["c", "x"], "y").count() == 0
    assert least_squares(rows, ["x"], "y").count() == 1
    assert regression_metrics(rows, "c", "x").first()["r2"] is None


def test_separated_poisson_sample_has_no_fit(spark):
    rng = np.random.default_rng(1)
    rows = [("split", float(x), float(rng.poisson(4) * (1 - x))) for x in [0, 1] * 40]
    rows += [("sound", float(x), float(rng.poisson(4 - 3 * x))) for x in [0, 1] * 40]
    frame = spark.createDataFrame(rows, "g string, x double, y double")
    assert [r["g"] for r in poisson_regression(frame, ["x"], "y", ["g"]).collect()] == ["sound"]
