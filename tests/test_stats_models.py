"""Correlation, density and regression operators against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators.models import hash_split, least_squares, poisson_regression, regression_metrics
from panelkit.operators.stats import correlation_matrix, kernel_density


def _avg_rank(x):
    return pd.Series(x).rank(method="average").to_numpy()


@pytest.fixture(scope="module")
def sample(spark):
    rnd = np.random.default_rng(3)
    n = 200
    a = rnd.integers(0, 10, n).astype(float)  # many ties
    b = a * 2 + rnd.normal(0, 3, n)
    c = np.full(n, 5.0)
    g = np.where(np.arange(n) < 120, "g1", "g2")
    pdf = pd.DataFrame({"g": g, "a": a, "b": b, "c": c})
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_global_correlation_matches_numpy(sample, method):
    pdf, df = sample
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"], method).collect()}
    x, y = pdf["a"].to_numpy(), pdf["b"].to_numpy()
    if method == "spearman":
        x, y = _avg_rank(x), _avg_rank(y)
    assert got[("a", "b")] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    assert got[("a", "a")] == 1.0
    assert got[("c", "c")] is None and got[("a", "c")] is None


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_grouped_correlation_matches_numpy(sample, method):
    pdf, df = sample
    got = {(r.g, r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b"], method, ["g"]).collect()}
    for g, part in pdf.groupby("g"):
        x, y = part["a"].to_numpy(), part["b"].to_numpy()
        if method == "spearman":
            x, y = _avg_rank(x), _avg_rank(y)
        assert got[(g, "b", "a")] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)


def test_kernel_density_example(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,)], "x double")
    rows = {r.i: r for r in kernel_density(df, "x", bandwidth=1.0, points=3).collect()}
    assert rows[1].point == pytest.approx(1.0)
    assert rows[1].density == pytest.approx(0.23163466, abs=1e-8)


def test_kernel_density_skips_constant_samples(spark):
    df = spark.createDataFrame([("k", 2.0), ("k", 2.0), ("m", 1.0), ("m", 2.0)], "g string, x double")
    got = kernel_density(df, "x", ["g"])
    assert {r.g for r in got.collect()} == {"m"} and got.count() == 100


def test_least_squares_matches_lstsq_and_rejects_collinear(spark):
    rnd = np.random.default_rng(5)
    n = 50
    x1, x2 = rnd.normal(size=n), rnd.normal(size=n)
    y = 1.5 + 2 * x1 - x2 + rnd.normal(0, 0.1, n)
    pdf = pd.DataFrame({"g": "ok", "x1": x1, "x2": x2, "y": y})
    bad = pd.DataFrame({"g": "flat", "x1": x1, "x2": x1 * 2, "y": y})
    df = spark.createDataFrame(pd.concat([pdf, bad]))
    fits = {r.g: r for r in least_squares(df, ["x1", "x2"], "y", ["g"]).collect()}
    coef = np.linalg.lstsq(np.column_stack([np.ones(n), x1, x2]), y, rcond=None)[0]
    assert set(fits) == {"ok"}
    assert [fits["ok"].intercept, fits["ok"].b_x1, fits["ok"].b_x2] == pytest.approx(list(coef), rel=1e-8)


def test_poisson_fit_solves_the_score_equations(spark):
    rnd = np.random.default_rng(9)
    n = 300
    x = rnd.normal(size=(n, 2))
    y = rnd.poisson(np.exp(0.5 + 0.3 * x[:, 0] - 0.2 * x[:, 1])).astype(float)
    pdf = pd.DataFrame({"g": "a", "x1": x[:, 0], "x2": x[:, 1], "y": y})
    zeros = pd.DataFrame({"g": "z", "x1": x[:, 0], "x2": x[:, 1], "y": 0.0})
    fit = {r.g: r for r in poisson_regression(spark.createDataFrame(pd.concat([pdf, zeros])), ["x1", "x2"], "y", ["g"]).collect()}
    assert set(fit) == {"a"}
    beta = np.array([fit["a"].intercept, fit["a"].b_x1, fit["a"].b_x2])
    design = np.column_stack([np.ones(n), x])
    score = design.T @ (y - np.exp(design @ beta))
    assert np.max(np.abs(score)) < 1e-6


def test_hash_split_is_stable_and_near_the_fraction(spark):
    df = spark.range(20000).withColumn("k", F.col("id").cast("string"))
    a = hash_split(df, ["k"], 0.2, 11)
    b = hash_split(df.repartition(7), ["k"], 0.2, 11)
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 3 * (0.16 / 20000) ** 0.5
    assert a.join(b, ["id", "k", "split"]).count() == 20000


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r.n == 3 and r.mae == pytest.approx(2 / 3) and r.rmse == pytest.approx((2 / 3) ** 0.5)
    assert r.r2 == pytest.approx(1 - 2 / 8)


def test_spark_ml_fits_agree_with_least_squares(spark):
    from panelkit.operators.models import glm_regression, linear_regression

    rnd = np.random.default_rng(1)
    n = 80
    x1, x2 = rnd.normal(size=n), rnd.normal(size=n)
    y = 3 + x1 - 2 * x2 + rnd.normal(0, 0.2, n)
    df = spark.createDataFrame(pd.DataFrame({"x1": x1, "x2": x2, "y": y}))
    _, coef = linear_regression(df, ["x1", "x2"], "y")
    got = {r.term: r.estimate for r in coef.collect()}
    ours = least_squares(df, ["x1", "x2"], "y").first()
    assert got["intercept"] == pytest.approx(ours.intercept, rel=1e-6)
    assert got["x2"] == pytest.approx(ours.b_x2, rel=1e-6)
    counts = df.withColumn("k", F.floor(F.exp(F.col("x1") * 0.3 + 1)))
    _, pcoef = glm_regression(counts, ["x1", "x2"], "k")
    assert pcoef.count() == 3


def test_align_series_full_outer(spark):
    from panelkit.operators.joins import align_series

    a = spark.createDataFrame([("X", 1, 10)], "c string, d int, confirmed int")
    b = spark.createDataFrame([("X", 2, 1)], "c string, d int, deaths int")
    rows = sorted(align_series([a, b], ["c", "d"]).collect())
    assert [tuple(r) for r in rows] == [("X", 1, 10, None), ("X", 2, None, 1)]
