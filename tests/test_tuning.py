"""Tuning by moments against Spark ML, and the tuned case predictions."""

import math
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import CrossValidator

from panelkit.operators.models import cross_validate_linear, cross_validate_poisson
from panelkit.plans import prediction

PENALTIES = [0.0, 0.1, 5.0, 300.0]


def library_errors(data, features):
    lr = LinearRegression(labelCol="y")
    cv = CrossValidator(
        estimator=Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), lr]),
        estimatorParamMaps=[{lr.regParam: p} for p in PENALTIES],
        evaluator=RegressionEvaluator(labelCol="y", metricName="rmse"),
        numFolds=3,
        foldCol="fold",
    )
    return cv.fit(data).avgMetrics


def test_errors_equal_the_library(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(300):
        a, b = draw.gauss(1e4, 5), draw.gauss(0, 300)
        rows.append((a, b, 7.0, 3 * a - b / 9 + draw.gauss(0, 20), draw.choice([0, 0, 1, 2])))
    data = spark.createDataFrame(rows, "a double, b double, constant double, y double, fold int")
    for features in (["a", "b"], ["b"]):
        expected = library_errors(data, features)
        assert cross_validate_linear(data, features, "y", "fold", PENALTIES) == pytest.approx(expected, rel=1e-6)
    with_constant = cross_validate_linear(data, ["a", "b", "constant"], "y", "fold", PENALTIES)
    assert with_constant == pytest.approx(library_errors(data, ["a", "b"]), rel=1e-6)
    assert all(map(math.isnan, cross_validate_linear(data.where("fold = 1"), ["a"], "y", "fold", PENALTIES)))


@pytest.fixture(scope="module")
def counts(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(300):
        a, b = draw.gauss(-40, 30), draw.gauss(5, 2)
        rows.append((a, b, float(max(0, round(60 + a / 2 + 4 * b + draw.gauss(0, 15)))), draw.choice([0, 0, 1, 2])))
    return spark.createDataFrame(rows, "a double, b double, y double, fold int").coalesce(2).cache()


def test_poisson_errors_equal_the_library(counts):
    """Fits that settle and fits that are cut short, with both links."""
    settings = [(link, steps, p) for link in ("log", "identity") for steps in (1, 3, 25) for p in (0.1, 5.0)]
    glr = GeneralizedLinearRegression(labelCol="y", family="poisson")
    cv = CrossValidator(
        estimator=Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), glr]),
        estimatorParamMaps=[{glr.link: link, glr.maxIter: n, glr.regParam: p} for link, n, p in settings],
        evaluator=RegressionEvaluator(labelCol="y", metricName="rmse"),
        numFolds=3,
        foldCol="fold",
        parallelism=4,
    )
    found = cross_validate_poisson(counts, ["a", "b"], "y", "fold", settings)
    assert found == pytest.approx(cv.fit(counts).avgMetrics, rel=1e-6)
    assert all(map(math.isnan, cross_validate_poisson(counts.where("fold = 1"), ["a"], "y", "fold", settings)))


def test_more_settings_take_no_more_passes(spark, counts):
    """Jobs are counted by their group, for one setting and for twelve."""
    jobs = []
    for penalties, limits in [([0.1], [6]), ([0.1, 0.5, 0.7, 5.0], [2, 4, 6])]:
        group = f"passes-{len(penalties)}"
        spark.sparkContext.setJobGroup(group, group)
        settings = [("log", steps, p) for steps in limits for p in penalties]
        cross_validate_poisson(counts, ["a", "b"], "y", "fold", settings, tol=0.0)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 6


@pytest.mark.parametrize("country", [prediction.DEFAULT_COUNTRY, None])
def test_case_prediction_scores_the_best_setting(spark, sf0001, country):
    """The reported linear model, fitted once more by Spark ML, gives the reported errors."""
    found = {r.model: r for r in prediction.case_prediction(spark, sf0001, country).collect()}
    assert set(found) == {"glm", "linear"}
    rows = prediction.split_rows(spark, sf0001, country)
    best = found["linear"]
    lr = LinearRegression(labelCol="label", regParam=best.reg_param, maxIter=best.max_iter)
    model = Pipeline(stages=[VectorAssembler(inputCols=prediction.FEATURES, outputCol="features"), lr])
    test = rows.where("split = 'test'")
    errors = [abs(r.label - r.prediction) for r in model.fit(rows.where("split = 'train'")).transform(test).collect()]
    assert best.n_test == len(errors)
    assert best.test_mae == pytest.approx(sum(errors) / len(errors), rel=1e-6)
    assert best.test_rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), rel=1e-6)
    tuned = prediction.model_tuning(spark, sf0001, country).where("model = 'linear' and best").collect()
    assert [r.mean_rmse for r in tuned] == [pytest.approx(best.cv_rmse)]
