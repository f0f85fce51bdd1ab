"""The model shared by all countries equals least squares with one indicator column per country."""

from __future__ import annotations

import os

import numpy as np
import pytest

from panelkit.operators.models import shared_slopes
from panelkit.plans.mobility import features
from panelkit.plans.panel import panel
from panelkit.plans.prediction import FEATURES, pooled_case_model


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pooled_case_model_equals_indicator_columns(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    cut = "2020-10-01"
    people = panel(spark, data_dir).toPandas()[["CC", "Country", "Date", "Population"]].fillna({"CC": ""})
    rows = features(spark, data_dir).toPandas().fillna({"CC": ""}).merge(people, on=["CC", "Country", "Date"])
    rows = rows[(rows.Confirmed_change >= 0) & (rows.Population > 0)]
    train = rows.Date.astype(str) < cut
    countries = sorted(set(rows.Country[train]))
    own = np.array([[float(c == k) for k in countries] for c in rows.Country])
    x = np.hstack([own, rows[FEATURES].to_numpy(float)])
    population = rows.Population.to_numpy(float)
    label = rows.Confirmed_change.to_numpy(float)
    scale = np.maximum(np.abs(x[train]).max(axis=0), 1e-9)
    beta = np.linalg.lstsq(x[train] / scale, (label * 1000 / population)[train], rcond=None)[0] / scale
    got = {r.Country: r for r in pooled_case_model(spark, data_dir, cut).collect()}
    assert set(got) == set(rows.Country[~train]) & set(countries) and got
    for country, r in got.items():
        test = ~train & (rows.Country == country)
        truth, predicted = label[test], (x @ beta * population / 1000)[test]
        assert (r.n_train, r.n_test) == ((train & (rows.Country == country)).sum(), test.sum())
        fitted = [r.intercept, *[r[f"b_{f}"] for f in FEATURES]]
        assert fitted == pytest.approx([beta[countries.index(country)], *beta[len(countries):]], rel=1e-6, abs=1e-10)
        assert r.mae == pytest.approx(np.abs(truth - predicted).mean(), rel=1e-6, abs=1e-6)
        total = ((truth - truth.mean()) ** 2).sum()
        assert r.r2 == (pytest.approx(1 - ((truth - predicted) ** 2).sum() / total, rel=1e-6) if total else None)


def test_no_row_when_slopes_are_not_unique(spark):
    # The second feature never moves within a group.
    rows = [("a", 1.0, 3.1, 2.0), ("a", 2.0, 3.1, 3.0), ("b", 5.0, 0.7, 1.0), ("b", 6.0, 0.7, 4.0)]
    df = spark.createDataFrame(rows, "g string, x double, z double, y double")
    assert shared_slopes(df, ["x", "z"], "y", "g").isEmpty()
    assert {(r.g, round(r.intercept, 9), round(r.b_x, 9)) for r in shared_slopes(df, ["x"], "y", "g").collect()} == {
        ("a", -0.5, 2.0), ("b", -8.5, 2.0)
    }
