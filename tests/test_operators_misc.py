"""Cleaning, aggregation and ranking operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.aggregates import attach_global_min, country_dimension, entity_summary, sum_by_key
from panelkit.operators.clean import cast_columns, conform_schema, drop_nulls, fill_nulls, harmonize_columns
from panelkit.operators.ranking import top_k
from panelkit.operators.windows import first_per_key, latest_per_key


def test_cast_columns_reads_integers_through_double(spark):
    df = spark.createDataFrame([("12.0", "2020-01-02"), ("1.2E7", "x")], "n string, d string")
    out = cast_columns(df, {"n": "bigint", "d": "date"}).collect()
    assert [(r.n, r.d) for r in out] == [(12, dt.date(2020, 1, 2)), (12000000, None)]


def test_conform_schema_requires_fields_and_keeps_extras(spark):
    df = spark.createDataFrame([("1", "a", "x")], "n string, s string, extra string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    out = conform_schema(df, schema)
    assert out.columns == ["n", "s", "extra"] and out.first().n == 1
    with pytest.raises(ValueError):
        conform_schema(df.drop("s"), schema)


def test_harmonize_fill_drop(spark):
    df = spark.createDataFrame([("X", None, 1), ("Y", 2.0, None)], "Country_Region string, m double, k int")
    out = harmonize_columns(df, rename={"Country_Region": "Country"}, drop=["k"])
    assert out.columns == ["Country", "m"]
    assert fill_nulls(out, ["m"]).where("m = 0").count() == 1
    assert drop_nulls(out, ["m"]).count() == 1


def test_country_dimension_ignores_provinces_and_keeps_zero_coordinates(spark):
    # Made-up lookup rows: a country row, a province row, and a second row of the same country.
    lookup = spark.createDataFrame(
        [("AA", "A", None, 0.0, 10.0, 100), ("AA", "A", "P", 50.0, 50.0, 7), ("AA", "A", None, 2.0, None, None)],
        "iso2 string, Country_Region string, Province_State string, Lat double, Long_ double, Population long",
    )
    row = country_dimension(lookup).first()
    assert (row.CC, row.Country, row.Population, row.Lat, row.Long) == ("AA", "A", 100, 1.0, 10.0)


def test_global_min_and_summary(spark):
    df = spark.createDataFrame([("A", 3, 1.0), ("A", 5, 3.0), ("B", 1, None)], "k string, v int, m double")
    assert {r.k: r.lo for r in attach_global_min(df, "v", "lo").collect()} == {"A": 1, "B": 1}
    s = {r.k: (r.v, r.m) for r in entity_summary(df, "k", ["v"], ["m"]).collect()}
    assert s == {"A": (5, 2.0), "B": (1, None)}
    assert {r.k: r.v for r in sum_by_key(df, ["k"], ["v"]).collect()} == {"A": 8, "B": 1}


def test_first_and_latest_per_key_keep_null_measures(spark):
    df = spark.createDataFrame(
        [("A", 1, 5), ("A", 2, None), ("B", 1, None), ("B", 3, 2)], "k string, t int, v int"
    )
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], "t").collect()}
    assert latest == {"A": None, "B": 2}
    first = {r.k: r.t for r in first_per_key(df, ["k"], ["t"], where=F.col("v").isNotNull()).collect()}
    assert first == {"A": 1, "B": 3}


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "name string, score double")
    rows = top_k(df, [F.col("score").desc_nulls_last(), F.col("name")], 3).orderBy("rank").collect()
    assert [(r["rank"], r.name) for r in rows] == [(1, "d"), (2, "a"), (3, "b")]
