"""CSV files: nothing is lost on the way out and back, and published headers are understood."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelkit.plans import export, mobility, panel, proximity
from panelkit.sources.readers import csv_scan, csv_sink, read_source_csv


def test_values_survive_the_files(spark, tmp_path):
    # Made-up text that is hard to write as CSV.
    texts = ["", None, " outer ", "NA", 'a "quoted", part', "two\nlines", "back\\", "Curaçao", "Curaçao", '"', "\\N"]
    rows = [(i, t, 1e17 + i, dt.date(2020, 1, 22)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, number double, day date")
    csv_sink(df, str(tmp_path / "out"))
    back = csv_scan(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_rows_with_a_wrong_number_of_fields_are_dropped_whatever_is_selected(spark, tmp_path):
    (tmp_path / "confirmed_series.csv").write_text(
        "Province/State,Country/Region,Lat,Long,1/22/20,1/23/20\n,Aland,1.5,2,3,4\n,Bland,1,2,3\n,Cland,1,2,3,4,5\n"
    )
    read = read_source_csv(spark, str(tmp_path), "confirmed_series")
    assert read.columns == ["Province_State", "Country_Region", "Lat", "Long", "d_1_22_20", "d_1_23_20"]
    assert [tuple(r) for r in read.collect()] == [(None, "Aland", 1.5, 2.0, "3", "4")]
    assert [r[0] for r in read.select("Country_Region").collect()] == ["Aland"]
    assert read.count() == 1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_export_describes_what_was_exported(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    got = {(r.export, r.column_name): r for r in export.stage_csv_export(spark, data_dir).collect()}
    tables = {
        "panel": panel.panel(spark, data_dir),
        "edges": proximity.edges(spark, data_dir),
        "features": mobility.features(spark, data_dir),
    }
    assert len(got) == sum(len(t.columns) for t in tables.values())
    for table, df in tables.items():
        rows = df.collect()
        for position, (column, kind) in enumerate(df.dtypes, 1):
            values = [r[column] for r in rows if r[column] is not None]
            r = got[table, column]
            assert (r.position, r.rows, r.nulls) == (position, len(rows), len(rows) - len(values))
            known = values and kind not in ("string", "date")
            assert r.total == (pytest.approx(sum(values), rel=1e-9, abs=1e-6) if known else None)
