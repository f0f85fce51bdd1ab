"""Melting wide series and the per-entity window operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators.reshape import melt, melt_series, series_cells
from panelkit.operators.windows import daily_change, rolling_mean, rolling_sum
from panelkit.plans.mobility import build_mobility_features


def test_melt_series_sums_duplicates_and_drops_empty_places(spark):
    # Made-up series: X has two provinces, Y reports nothing.
    df = spark.createDataFrame(
        [("p1", "X", "1", None), ("p2", "X", "2", "5"), (None, "Y", None, None)],
        "Province_State string, Country_Region string, d_1_1_20 string, d_1_2_20 string",
    )
    per_country = (
        melt_series(df, "confirmed_series", "Province_State")
        .groupBy("Country", "Date").agg(F.sum("value").alias("v")).orderBy("Date").collect()
    )
    assert [(r.Country, r.Date, r.v) for r in per_country] == [
        ("X", dt.date(2020, 1, 1), 3), ("X", dt.date(2020, 1, 2), 5)
    ]


def test_series_cells_keeps_every_cell(spark):
    df = spark.createDataFrame(
        [("p1", "X", "1", None), ("p1", "X", "1", None)],
        "Province_State string, Country_Region string, d_1_1_20 string, d_1_2_20 string",
    )
    cells = series_cells(df, "s", "Province_State")
    assert cells.count() == 4
    assert sorted(r.column_name for r in cells.collect()) == ["d_1_1_20", "d_1_1_20", "d_1_2_20", "d_1_2_20"]


def test_melt_keeps_null_cells(spark):
    df = spark.createDataFrame([(1, None, 2)], "id int, a int, b int")
    assert melt(df, ["id"], ["a", "b"]).count() == 2


def test_daily_change_and_week_sum(spark):
    df = spark.createDataFrame(
        [("X", i, v) for i, v in enumerate([1, 3, None, 10, 9])], "k string, t int, v long"
    )
    out = rolling_sum(daily_change(df, ["k"], "t", ["v"]), ["k"], "t", ["v_change"], {"_week": 7})
    rows = out.orderBy("t").collect()
    assert [r.v_change for r in rows] == [None, 2, None, None, -1]
    assert [r.v_change_week for r in rows] == [None, 2, 2, 2, 1]


def test_rolling_mean_partial_frames(spark):
    df = spark.createDataFrame([("X", 0, 2.0), ("X", 1, 4.0), ("X", 2, 9.0)], "k string, t int, m double")
    rows = rolling_mean(df, ["k"], "t", ["m"], {"_2": 2}).orderBy("t").collect()
    assert [r.m_2 for r in rows] == [2.0, 3.0, 6.5]


def test_missing_mobility_is_zero_before_the_mean(spark):
    cases = spark.createDataFrame(
        [("C", dt.date(2020, 1, d), "X", 1, 0, 0, 0) for d in (1, 2, 3)],
        "CC string, Date date, Country string, Confirmed long, Deaths long, Recovered long, WHOCases long",
    )
    mob = spark.createDataFrame([("C", dt.date(2020, 1, 1), -30.0), ("C", dt.date(2020, 1, 3), -60.0)],
                                "CC string, Date date, mobility double")
    rows = build_mobility_features(cases, mob).orderBy("Date").collect()
    assert [r.mobility_week for r in rows] == [-30.0, -15.0, -30.0]


def test_one_null_counter_voids_two_changes(spark):
    cases = spark.createDataFrame(
        [("C", dt.date(2020, 1, d), "X", v, 0, 0, 0) for d, v in [(1, 1), (2, None), (3, 4), (4, 6)]],
        "CC string, Date date, Country string, Confirmed long, Deaths long, Recovered long, WHOCases long",
    )
    mob = spark.createDataFrame([], "CC string, Date date, mobility double")
    rows = build_mobility_features(cases, mob).orderBy("Date").collect()
    assert [r.Confirmed_change for r in rows] == [0, 0, 0, 2]
    assert [r.Confirmed for r in rows] == [1, 0, 4, 6]
