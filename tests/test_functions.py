"""Scalar expressions: count parsing, dates, rates and distances."""

from __future__ import annotations

import datetime as dt


from panelkit.functions.counts import is_unreadable, parse_count
from panelkit.functions.dates import day_column_date, day_column_name, parse_us_date
from panelkit.functions.geo import whole_km
from panelkit.functions.measures import per_capita, safe_rate


def test_parse_count_reads_numbers_through_double(spark):
    df = spark.createDataFrame(
        [("12",), ("12.0",), ("12.9",), ("1.2E7",), (" 7 ",), ("NA",), ("",), ("-",), (None,), ("n/a",)], "c string"
    )
    got = [r.v for r in df.select(parse_count("c").alias("v")).collect()]
    assert got == [12, 12, 12, 12000000, 7, None, None, None, None, None]


def test_unreadable_excludes_null_and_padded_numbers(spark):
    df = spark.createDataFrame([(" 5 ",), ("unknown",), ("",), (None,), ("1e3",)], "c string")
    got = [r.u for r in df.select(is_unreadable("c").alias("u")).collect()]
    assert got == [False, True, True, False, False]


def test_day_column_names():
    assert day_column_date("d_1_22_20") == dt.date(2020, 1, 22)
    assert day_column_date("d_12_31_21") == dt.date(2021, 12, 31)
    assert day_column_date("d_2_30_20") is None
    assert day_column_date("Province_State") is None
    assert day_column_name(dt.date(2021, 3, 6)) == "d_3_6_21"


def test_parse_us_date(spark):
    df = spark.createDataFrame([("1/2/20",), ("01/02/20",), ("2/30/20",), ("x",)], "s string")
    got = [r.d for r in df.select(parse_us_date("s").alias("d")).collect()]
    assert got == [dt.date(2020, 1, 2), dt.date(2020, 1, 2), None, None]


def test_safe_rate(spark):
    df = spark.createDataFrame([(0, 0), (None, 0), (1, 4), (1, None)], "n long, d long")
    got = [r.r for r in df.select(safe_rate("n", "d").alias("r")).collect()]
    assert got == [0.0, 0.0, 0.25, None]


def test_per_capita_does_not_overflow(spark):
    df = spark.createDataFrame([(3_000_000, 12_000_000), (5, 0), (5, None)], "c long, p long")
    got = [r.v for r in df.select(per_capita("c", "p").alias("v")).collect()]
    assert got == [250.0, None, None]


def test_whole_km_on_the_equator_and_across_edges(spark):
    rows = [(0.0, 0.0, 0.0, 0.005), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 6.29), (0.0, 0.0, 0.0, 6.3),
            (0.0, 179.5, 0.0, -179.5), (89.5, 0.0, 89.5, 180.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.k for r in df.select(whole_km("a", "b", "c", "d").alias("k")).collect()]
    assert got == [0, 111, 699, 700, 111, 111, None]
