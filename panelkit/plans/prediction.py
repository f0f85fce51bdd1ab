"""Predicting daily new cases from mobility: splits, fits, hold-out scores, tuning.

The regression rows are the feature-table rows with a non-negative daily case
change; the label is that change and the features are the three mobility
columns. Splits and folds hash each row's key, so they do not depend on
partitioning. Fits are Spark aggregations (least squares), grouped maps
(per-country Poisson) or Spark ML pipelines. Tuning judges all settings in
shared passes over the rows and fits only the best one with Spark ML.
"""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.models import (
    cross_validate_linear,
    cross_validate_poisson,
    expanding_backtest,
    fold_column,
    hash_split,
    least_squares,
    poisson_regression,
    predict_linear,
    regression_metrics,
    shared_slopes,
)
from panelkit.plans.mobility import features
from panelkit.plans.panel import panel

DEFAULT_COUNTRY = "New Valdoria"
SEED = 123456
FEATURES = ["mobility", "mobility_week", "mobility_month"]
KEY = ["CC", "Country", "Date"]
MAX_ITERS = [10, 50, 100]
REG_PARAMS = [0.1, 0.5, 0.7]
FOLDS = 3


def regression_rows(spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Feature rows with Confirmed_change >= 0 (of one country, or all when None), with ``label``."""
    rows = features(spark, data_dir).where(F.col("Confirmed_change") >= 0)
    if country is not None:
        rows = rows.where(F.col("Country") == country)
    return rows.withColumn("label", F.col("Confirmed_change").cast("double"))


def split_rows(
    spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY, seed: int = SEED
) -> DataFrame:
    return hash_split(regression_rows(spark, data_dir, country), KEY, 0.2, seed)


def train_test_split(
    spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY, seed: int = SEED
) -> DataFrame:
    """Seeded 80/20 split of the regression rows, decided by each row's key."""
    return split_rows(spark, data_dir, country, seed).select(*KEY, "split")


def mobility_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the unique least-squares line of daily new cases on the mobility features."""
    rows = regression_rows(spark, data_dir, None)
    return least_squares(rows, FEATURES, "label", ["Country"], min_rows=4)


def mobility_poisson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the Poisson log-link model of daily new cases on the mobility features."""
    rows = regression_rows(spark, data_dir, None)
    return poisson_regression(rows, FEATURES, "label", ["Country"], min_rows=4)


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month: the error of a line fitted on all earlier months, and of their plain mean."""
    rows = regression_rows(spark, data_dir, None).withColumn("month", F.trunc("Date", "month"))
    return expanding_backtest(rows, FEATURES, "label", "Country", "month")


def pooled_case_model(spark: SparkSession, data_dir: str, cut: str = "2021-01-01") -> DataFrame:
    """One model of new cases per 1,000 people for all countries, fitted before ``cut`` and tested from then on.

    Countries share the mobility coefficients, so those with few rows profit
    from the others; each has its own intercept, its usual level. Errors are in
    cases. One row per country with days on both sides of ``cut``.
    """
    people = panel(spark, data_dir).where(F.col("Population") > 0).select(*KEY, "Population")
    same = F.col("r.Country").eqNullSafe(F.col("p.Country")) & (F.col("r.Date") == F.col("p.Date"))
    rows = (
        regression_rows(spark, data_dir, None).alias("r")
        .join(people.alias("p"), same & F.col("r.CC").eqNullSafe(F.col("p.CC")))
        .select("r.Country", "r.Date", *FEATURES, "label", "Population")
        .withColumn("per_1000", F.col("label") * 1000 / F.col("Population"))
    )
    before = F.col("Date") < F.lit(cut).cast("date")
    model = shared_slopes(rows.where(before), FEATURES, "per_1000", "Country").withColumnRenamed("n", "n_train")
    scored = rows.where(~before).join(model, "Country")
    predicted = F.col("intercept") + sum(F.col(f"b_{f}") * F.col(f) for f in FEATURES)
    error = F.col("label") - predicted * F.col("Population") / 1000
    coefficients = ["intercept", *[f"b_{f}" for f in FEATURES]]
    mae = F.avg(F.abs(error))
    tested = scored.groupBy("Country", "n_train", *coefficients).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.when(mae < 1e-6, 0.0).otherwise(mae).alias("mae"),
        F.when(
            F.min("label") < F.max("label"), 1 - F.sum(error * error) / (F.var_pop("label") * F.count(F.lit(1)))
        ).alias("r2"),
    )
    return tested.select("Country", "n_train", "n_test", *coefficients, "mae", "r2")


def holdout_predictions(
    spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY, seed: int = SEED
) -> DataFrame:
    """Least squares fitted on the train rows, predicting every row of the split."""
    rows = split_rows(spark, data_dir, country, seed)
    coef = least_squares(rows.where(F.col("split") == "train"), FEATURES, "label")
    scored = predict_linear(rows, coef, FEATURES)
    return scored.select(*KEY, "split", "label", "prediction")


def holdout_metrics(
    spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY, seed: int = SEED
) -> DataFrame:
    """Test-set MAE, RMSE and R2 of the held-out least-squares model."""
    test = holdout_predictions(spark, data_dir, country, seed).where(F.col("split") == "test")
    return regression_metrics(test)


def model_grids(max_iters=MAX_ITERS, reg_params=REG_PARAMS):
    """(model name, estimator, param maps, setting descriptions) for GLM and linear models.

    The GLM grid crosses {tweedie, poisson with identity link, poisson with
    log link} with max iterations and regularisation. Tweedie takes its link
    from ``linkPower`` and ignores ``link``, so crossing it with both links
    would only repeat settings.
    """
    glr = GeneralizedLinearRegression(featuresCol="features", labelCol="label")
    lr = LinearRegression(featuresCol="features", labelCol="label")
    glm_maps, glm_desc = [], []
    for (family, link), it, reg in itertools.product(
        [("tweedie", None), ("poisson", "identity"), ("poisson", "log")], max_iters, reg_params
    ):
        pm = {glr.family: family, glr.maxIter: it, glr.regParam: reg}
        if link is not None:
            pm[glr.link] = link
        glm_maps.append(pm)
        glm_desc.append((family, link or "power", it, reg))
    lr_maps, lr_desc = [], []
    for it, reg in itertools.product(max_iters, reg_params):
        lr_maps.append({lr.maxIter: it, lr.regParam: reg})
        lr_desc.append(("gaussian", "identity", it, reg))
    return [("glm", glr, glm_maps, glm_desc), ("linear", lr, lr_maps, lr_desc)]


def _least(metrics: list[float]) -> int:
    """The setting with the least mean RMSE; those without one come last."""
    if all(map(math.isnan, metrics)):
        raise ValueError("no setting has an RMSE: a fold holds no rows or all predictions overflow")
    return min(range(len(metrics)), key=lambda i: (math.isnan(metrics[i]), metrics[i]))


def _setting_kind(estimator, setting) -> str | None:
    """"linear" for least squares, the link for Poisson models, None for others."""
    model = estimator.copy(setting)
    if isinstance(model, LinearRegression):
        return "linear"
    family = model.getFamily().lower()
    if family == "poisson":
        link = model.getLink().lower() if model.isSet(model.link) else "log"
        return link if link in ("log", "identity") else None
    # With the default powers, the Tweedie family is the normal distribution with identity link.
    plain = family == "tweedie" and model.getVariancePower() == 0 and not model.isSet(model.linkPower)
    return "linear" if plain else None


def _mean_errors(data: DataFrame, pipeline: Pipeline, maps, folds: int, seed: int, parallelism: int) -> list[float]:
    """The mean RMSE over the folds of every setting of the pipeline's last stage."""
    estimator = pipeline.getStages()[-1]
    kinds = [_setting_kind(estimator, setting) for setting in maps]
    errors = {}
    if linear := [i for i, kind in enumerate(kinds) if kind == "linear"]:
        penalties = [maps[i][estimator.regParam] for i in linear]
        errors |= zip(linear, cross_validate_linear(data, FEATURES, "label", "fold", penalties), strict=True)
    if poisson := [i for i, kind in enumerate(kinds) if kind in ("log", "identity")]:
        settings = [(kinds[i], maps[i][estimator.maxIter], maps[i][estimator.regParam]) for i in poisson]
        errors |= zip(poisson, cross_validate_poisson(data, FEATURES, "label", "fold", settings), strict=True)
    if others := [i for i, kind in enumerate(kinds) if kind is None]:
        cv = CrossValidator(
            estimator=pipeline,
            estimatorParamMaps=[maps[i] for i in others],
            evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
            numFolds=folds,
            foldCol="fold",
            seed=seed,
            parallelism=parallelism,
        ).fit(data)
        errors |= zip(others, cv.avgMetrics, strict=True)
    return [errors[i] for i in range(len(maps))]


def tune(train: DataFrame, grids, folds: int = FOLDS, seed: int = SEED, parallelism: int | None = None):
    """Cross-validate every grid on RMSE and fit the best setting to all of ``train``.

    Returns [(name, mean RMSEs, best index, model, descriptions)]. Linear
    settings are all judged from the moments of each fold, in one pass, and
    Poisson settings together, in one pass per step of the slowest. Others are
    fitted one by one, ``parallelism`` at a time (default: the cluster's). All
    read the cached training rows.
    """
    parallelism = parallelism or train.sparkSession.sparkContext.defaultParallelism
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = fold_column(train, KEY, folds, seed).select("fold", *FEATURES, "label")
    data = rows.persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name, estimator, maps, desc in grids:
            pipeline = Pipeline(stages=[assembler, estimator])
            metrics = _mean_errors(data, pipeline, maps, folds, seed, parallelism)
            best = _least(metrics)
            results.append((name, metrics, best, pipeline.fit(data, maps[best]), desc))
    finally:
        data.unpersist()
    return results


def _tuning_rows(spark: SparkSession, results) -> DataFrame:
    rows = [
        (name, family, link, int(it), float(reg), None if math.isnan(m) else float(m), i == best)
        for name, metrics, best, _, desc in results
        for i, ((family, link, it, reg), m) in enumerate(zip(desc, metrics, strict=True))
    ]
    return spark.createDataFrame(
        rows,
        "model string, family string, link string, max_iter int, reg_param double, mean_rmse double, best boolean",
    )


def model_tuning(spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """3-fold grid search on RMSE: every GLM and linear setting's mean metric (NULL if it has none), best marked."""
    train = split_rows(spark, data_dir, country).where(F.col("split") == "train")
    return _tuning_rows(spark, tune(train, model_grids()))


def case_prediction(spark: SparkSession, data_dir: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Tuned GLM and linear models of daily new cases: best settings and test MAE, RMSE and R2."""
    rows = split_rows(spark, data_dir, country)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    results = tune(train, model_grids())
    parts = []
    for name, metrics, best, model, desc in results:
        family, link, it, reg = desc[best]
        scored = regression_metrics(model.transform(test))
        parts.append(
            scored.select(
                F.lit(name).alias("model"), F.lit(family).alias("family"), F.lit(link).alias("link"),
                F.lit(int(it)).alias("max_iter"), F.lit(float(reg)).alias("reg_param"),
                F.lit(float(metrics[best])).alias("cv_rmse"),
                F.col("n").alias("n_test"), F.col("mae").alias("test_mae"),
                F.col("rmse").alias("test_rmse"), F.col("r2").alias("test_r2"),
            )
        )
    return parts[0].unionByName(parts[1])


def case_prediction_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned case prediction over the rows of all countries together."""
    return case_prediction(spark, data_dir, None)
