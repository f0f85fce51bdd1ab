"""Regression operators: keyed splits, least squares, Poisson fits, metrics, tuning.

Least squares is solved from sufficient statistics: one Spark aggregation of
means, variances and covariances per group (partial aggregation, any group
size), then a p x p solve per group on that small table. Poisson fits need
iterations over the rows, so each group's rows go through a grouped-map
Newton solver; a group is one country's days, bounded by the reporting span.
Cross-validation judges all settings and folds together: linear models from
the moments of each fold, Poisson models from one pass over the rows per step.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import ship_by_value

ship_by_value(__name__)

_HASH_MODULUS = 1_000_000_007


def unit_hash(seed: int, cols: list[str]) -> Column:
    """A value in [0, 1) that depends only on the seed and the row's key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_HASH_MODULUS)) / F.lit(
        float(_HASH_MODULUS)
    )


def hash_split(
    df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 123456
) -> DataFrame:
    """Adds ``split`` (train/test): test with probability ``test_fraction`` by key hash.

    Unlike ``randomSplit``, the side of a row does not depend on partitioning
    or order, so reruns and retried tasks give the same split.
    """
    return df.withColumn(
        "split", F.when(unit_hash(seed, key_cols) < test_fraction, "test").otherwise("train")
    )


def fold_column(df: DataFrame, key_cols: list[str], folds: int, seed: int, out: str = "fold") -> DataFrame:
    """Adds an integer fold 0..folds-1 from the key hash (for CrossValidator's foldCol)."""
    return df.withColumn(out, F.floor(unit_hash(seed + 1, key_cols) * folds).cast("int"))


def _coef_schema(group_fields: list[T.StructField], features: list[str]) -> T.StructType:
    return T.StructType(
        group_fields
        + [T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType())]
        + [T.StructField(f"b_{f}", T.DoubleType()) for f in features]
    )


def _unique_solution(cov: np.ndarray, rtol: float = 1e-10) -> bool:
    scale = np.sqrt(np.diag(cov))
    if not np.all(np.isfinite(scale)) or np.any(scale <= 0):
        return False
    corr = cov / np.outer(scale, scale)
    return float(np.linalg.eigvalsh(corr).min()) > rtol


def least_squares(
    df: DataFrame,
    features: list[str],
    label: str,
    group_cols: list[str] | tuple[str, ...] = (),
    min_rows: int | None = None,
) -> DataFrame:
    """Unpenalised least squares with intercept, per group.

    Returns (group..., n, intercept, b_<feature>...), one row per group whose
    minimiser is unique: at least ``min_rows`` rows (default: features + 1) and
    no feature constant or collinear with others.
    """
    group_cols = list(group_cols)
    p = len(features)
    need = min_rows if min_rows is not None else p + 1
    data = df.select(*group_cols, *[F.col(f).cast("double").alias(f) for f in features],
                     F.col(label).cast("double").alias("_y")).dropna(subset=[*features, "_y"])
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_my")]
    aggs += [F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(features[i], features[j]).alias(f"_c{i}_{j}") for i in range(p) for j in range(i, p)]
    # Rounding can leave a constant feature with a tiny variance; its range is exact.
    aggs += [(F.min(f) < F.max(f)).alias(f"_varies{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(f, "_y").alias(f"_cy{i}") for i, f in enumerate(features)]
    moments = data.groupBy(*group_cols).agg(*aggs) if group_cols else data.agg(*aggs)
    group_fields = [moments.schema[c] for c in group_cols]
    schema = _coef_schema(group_fields, features)

    def solve(batches):
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                n = int(r["_n"])
                if n < need or not all(r[f"_varies{i}"] for i in range(p)):
                    continue
                cov = np.empty((p, p))
                for i, j in itertools.product(range(p), range(p)):
                    a, b = min(i, j), max(i, j)
                    cov[i, j] = r[f"_c{a}_{b}"]
                if not _unique_solution(cov):
                    continue
                cxy = np.array([r[f"_cy{i}"] for i in range(p)])
                beta = np.linalg.solve(cov, cxy)
                means = np.array([r[f"_m{i}"] for i in range(p)])
                intercept = r["_my"] - float(beta @ means)
                out.append([r[c] for c in group_cols] + [n, intercept] + [float(b) for b in beta])
            yield pd.DataFrame(out, columns=schema.names)

    return moments.mapInPandas(solve, schema)


def _merge_moments(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, means, covariances) of several parts of a table taken together."""
    n = sum(rows for rows, _, _ in parts)
    mean = sum(rows * m for rows, m, _ in parts) / n
    cov = sum(rows * (c + np.outer(m - mean, m - mean)) for rows, m, c in parts) / n
    return n, mean, cov


def cross_validate_linear(
    df: DataFrame, features: list[str], label: str, fold_col: str, reg_params: list[float]
) -> list[float]:
    """Mean RMSE over the folds of a ridge regression, for each penalty; NaN if a fold can't be tested.

    Means and covariances per fold are all that every fit and every error needs,
    so one aggregate serves all penalties and folds. Penalties act on
    standardised columns, as in Spark ML's LinearRegression, which gives the
    same errors. Rows with a NULL are left out. The driver gets one row per fold.
    """
    columns = [*features, label]
    data = df.select(fold_col, *(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns))).dropna()
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = data.groupBy(fold_col).agg(
        F.count("*"),
        F.array(*(F.avg(f"v{i}") for i in range(len(columns)))),
        F.array(*(F.covar_pop(f"v{i}", f"v{j}") for i, j in pairs)),
    )
    folds = []
    for _, n, mean, upper in rows.collect():
        cov = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, upper, strict=True):
            cov[i, j] = cov[j, i] = value
        folds.append((n, np.array(mean), cov))
    if len(folds) < 2:
        return [math.nan] * len(reg_params)
    errors = np.zeros((len(reg_params), len(folds)))
    for k, (_, mean, cov) in enumerate(folds):
        _, train_mean, train = _merge_moments(folds[:k] + folds[k + 1 :])
        deviation = np.sqrt(np.diag(train).clip(0))
        scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
        standard = train * np.outer(scale, scale)
        for p, penalty in enumerate(reg_params):
            ridge = standard[:-1, :-1] + penalty * scale[-1] * np.eye(len(features))
            slopes = np.linalg.lstsq(ridge, standard[:-1, -1], rcond=None)[0] * deviation[-1] * scale[:-1]
            weights = np.append(-slopes, 1.0)  # label minus prediction, but for the intercept
            errors[p, k] = math.sqrt(max(weights @ cov @ weights, 0.0) + (weights @ (mean - train_mean)) ** 2)
    return errors.mean(axis=1).tolist()


def _sum_by_fold(data: DataFrame, part, shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``part(fold, features, label)`` over all rows of ``data`` (fold, features..., label).

    ``part`` gets many rows of one fold at a time, as arrays. The driver gets one row per task.
    """

    def add(batches):
        total = np.zeros(shape)
        for batch in batches:
            values = batch.to_numpy(float)
            for fold in np.unique(values[:, 0]):
                rows = values[values[:, 0] == fold]
                with np.errstate(all="ignore"):
                    total += part(fold, rows[:, 1:-1], rows[:, -1:])
        yield pd.DataFrame({"total": [total.ravel()]})

    return sum(np.array(r.total) for r in data.mapInPandas(add, "total array<double>").collect()).reshape(shape)


def _poisson_rates(x: np.ndarray, coefficients: np.ndarray, log: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linear predictors and expected counts of every row (down) under every model (across)."""
    eta = coefficients[:, 0] + x @ coefficients[:, 1:].T
    rates = eta.copy()
    rates[:, log] = np.exp(eta[:, log])
    return eta, np.maximum(rates, 1e-16)


def _ridge(sums: np.ndarray, width: int, penalty: float, standardised: bool) -> np.ndarray:
    """Intercept and slopes of weighted least squares from sums over the rows.

    ``sums`` has those of the products of (1, features) with each other, then with
    the label, then of the squared label. The penalty acts on the slopes as they
    are or, if ``standardised``, on those of columns and label of variance 1.
    """
    sums = sums / sums[0]
    if not np.all(np.isfinite(sums)):
        return np.full(width, math.nan)
    products, targets, square = sums[: width * width].reshape(width, width), sums[width * width : -1], sums[-1]
    mean, label = products[0, 1:], targets[0]
    cov = products[1:, 1:] - np.outer(mean, mean)
    penalties = np.full(width - 1, penalty)
    if standardised:
        deviation = math.sqrt(max(square - label**2, 0.0))
        penalties *= np.diag(cov) / deviation if deviation > 0 else 0.0
    slopes = np.linalg.lstsq(cov + np.diag(penalties), targets[1:] - mean * label, rcond=None)[0]
    return np.append(label - mean @ slopes, slopes)


def cross_validate_poisson(
    df: DataFrame, features: list[str], label: str, fold_col: str, settings: list[tuple[str, int, float]],
    tol: float = 1e-6,
) -> list[float]:
    """Mean RMSE over the folds of a Poisson regression, for each (link, most steps, penalty).

    The link is "log" or "identity". All fits take their steps together: one pass
    over ``df`` gives the next step of every setting and fold, so there are as many
    passes as the slowest fit has steps. Settings that differ only in their steps
    are one fit, judged at several points. Steps, penalties and ``tol`` are those
    of Spark ML's GeneralizedLinearRegression, which gives the same errors. NaN if
    a fold can't be tested or a fit overflows. Rows with a NULL are left out.
    """
    columns = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate([*features, label])]
    data = df.select(F.col(fold_col).cast("double").alias("fold"), *columns).dropna()
    held = data.groupBy("fold").agg(F.count("*"), *(F.avg(f"v{i}") for i in range(len(features)))).collect()
    if len(held) < 2:
        return [math.nan] * len(settings)
    sizes = {r[0]: r[1] for r in held}
    # Features near zero lose no digits in the sums; the intercept takes up the difference.
    centre = np.average([r[2:] for r in held], axis=0, weights=[r[1] for r in held])
    fits = sorted({(link, penalty, fold) for link, _, penalty in settings for fold in sizes})
    log = np.array([link == "log" for link, _, _ in fits])
    left_out = np.array([fold for _, _, fold in fits])
    width = len(features) + 1
    n_sums = width * (width + 1) + 1

    def step(coefficients: np.ndarray | None, moving: np.ndarray) -> np.ndarray:
        def moments(fold, x, y):
            used = moving & (left_out != fold)
            x, logs = x - centre, log[used]
            if coefficients is None:
                start = np.maximum(y, 0.1)
                target = np.where(logs, np.log(start), start)
                weight = np.ones_like(target)
            else:
                eta, rates = _poisson_rates(x, coefficients[used], logs)
                target = eta + (y - rates) / np.where(logs, rates, 1.0)
                weight = np.where(logs, rates, 1 / rates)
            row = np.column_stack([np.ones(len(x)), x])
            products = (row[:, :, None] * row[:, None, :]).reshape(len(x), -1)
            squares = (weight * target**2).sum(axis=0)
            total = np.zeros((len(fits), n_sums))
            total[used] = np.column_stack([weight.T @ products, (weight * target).T @ row, squares])
            return total

        first = coefficients is None
        found = np.full((len(fits), width), math.nan) if first else coefficients.copy()
        sums = _sum_by_fold(data, moments, (len(fits), n_sums))
        for i in np.flatnonzero(moving):
            found[i] = _ridge(sums[i], width, fits[i][1], standardised=first)
        return found

    moving = np.ones(len(fits), dtype=bool)
    coefficients = step(None, moving)
    limits = sorted({steps for _, steps, _ in settings})
    reached, steps = [], 0
    for limit in limits:
        while steps < limit and moving.any():
            before, coefficients = coefficients, step(coefficients, moving)
            # A fit that overflowed has no change to compare, and stops too.
            moving &= np.abs(coefficients - before).max(axis=1) >= tol
            steps += 1
        reached.append(coefficients)

    def squares(fold, x, y):
        tested = left_out == fold
        total = np.zeros((len(limits), len(fits)))
        for i, model in enumerate(reached):
            _, rates = _poisson_rates(x - centre, model[tested], log[tested])
            total[i, tested] = ((y - rates) ** 2).sum(axis=0)
        return total

    errors = np.sqrt(_sum_by_fold(data, squares, (len(limits), len(fits))) / [sizes[f] for f in left_out])
    return [
        float(np.mean([errors[limits.index(steps), fits.index((link, penalty, fold))] for fold in sizes]))
        for link, steps, penalty in settings
    ]


def expanding_backtest(df: DataFrame, features: list[str], label: str, group_col: str, period: str) -> DataFrame:
    """Least squares tested in time order: each period is predicted from all earlier ones of its group.

    Returns (group, period, n_train, n_test, mae, r2, baseline_mae) where the
    fit is unique. ``baseline_mae`` is the error of the mean earlier label; r2
    is NULL if the period's labels are constant; errors that are only rounding
    count as 0. A group is one time series and is fitted in one task.
    """
    fields = [df.schema[group_col], df.schema[period]]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField(c, T.LongType()) for c in ("n_train", "n_test")]
        + [T.StructField(c, T.DoubleType()) for c in ("mae", "r2", "baseline_mae")]
    )
    data = df.select(
        group_col, period, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).alias("_y")
    ).dropna(subset=[*features, "_y"])

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(period, kind="stable")
        x, y = rows[features].to_numpy(float), rows["_y"].to_numpy(float)
        when = rows[period].to_numpy()
        starts = np.flatnonzero(np.r_[True, when[1:] != when[:-1]])
        out = []
        for a, b in zip(starts, np.r_[starts[1:], len(rows)]):
            past, tested = x[:a], y[a:b]
            if a <= len(features) or np.any(past.min(axis=0) == past.max(axis=0)):
                continue
            centre, mean = past.mean(axis=0), y[:a].mean()
            cov = (past - centre).T @ (past - centre) / a
            if not _unique_solution(cov):
                continue
            scale = np.sqrt(np.diag(cov))
            slopes = np.linalg.lstsq((past - centre) / scale, y[:a] - mean, rcond=None)[0]
            error = tested - mean - (x[a:b] - centre) / scale @ slopes
            mae = float(np.abs(error).mean())
            varies = tested.min() < tested.max()
            r2 = 1 - float(error @ error) / float(((tested - tested.mean()) ** 2).sum()) if varies else None
            out.append(
                [rows[group_col].iloc[0], when[a], a, b - a, mae if mae >= 1e-6 else 0.0, r2,
                 float(np.abs(tested - mean).mean())]
            )
        return pd.DataFrame(out, columns=schema.names)

    return data.groupBy(group_col).applyInPandas(test, schema)


def _poisson_irls(x: np.ndarray, y: np.ndarray, max_iter: int = 100, tol: float = 1e-10):
    """Poisson log-link MLE by Newton steps on standardised features; None if no unique MLE."""
    n, p = x.shape
    if n < p + 1 or not np.any(y > 0):
        return None
    mu_x, sd_x = x.mean(axis=0), x.std(axis=0)
    if np.any(x.min(axis=0) == x.max(axis=0)):
        return None
    z = np.column_stack([np.ones(n), (x - mu_x) / sd_x])
    if np.linalg.matrix_rank(z) < p + 1:
        return None
    beta = np.zeros(p + 1)
    beta[0] = math.log(y.mean())
    loglik = -np.inf
    for _ in range(max_iter):
        eta = z @ beta
        mu = np.exp(eta)
        # Rows whose rate falls to nothing no longer hold the coefficients. If the
        # others don't fix them, the likelihood grows without end along some direction.
        if np.linalg.matrix_rank(z[mu > 1e-9 * y.mean()]) < p + 1:
            return None
        grad = z.T @ (y - mu)
        hess = z.T @ (z * mu[:, None])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        t = 1.0
        while True:
            cand = beta + t * step
            eta_c = z @ cand
            if np.max(np.abs(eta_c)) <= 700:
                ll = float(y @ eta_c - np.exp(eta_c).sum())
                if ll >= loglik - 1e-12 or t < 1e-8:
                    break
            t /= 2
        beta, loglik = cand, ll
        if np.max(np.abs(t * step)) < tol * (1 + np.max(np.abs(beta))):
            slopes = beta[1:] / sd_x
            return float(beta[0] - slopes @ mu_x), slopes
    raise RuntimeError(f"the Poisson fit has not settled after {max_iter} steps")


def poisson_regression(
    df: DataFrame, features: list[str], label: str, group_cols: list[str], min_rows: int | None = None
) -> DataFrame:
    """Unpenalised Poisson regression with log link per group (grouped map).

    Returns (group..., n, intercept, b_<feature>...) for groups whose maximum
    likelihood estimate exists and is unique (some positive label, at least
    ``min_rows`` rows, no constant or collinear feature, and convergence).
    """
    p = len(features)
    need = min_rows if min_rows is not None else p + 1
    data = df.select(*group_cols, *[F.col(f).cast("double").alias(f) for f in features],
                     F.col(label).cast("double").alias("_y")).dropna(subset=[*features, "_y"])
    schema = _coef_schema([data.schema[c] for c in group_cols], features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = [pdf[c].iloc[0] for c in group_cols]
        n = len(pdf)
        if n < need:
            return pd.DataFrame([], columns=schema.names)
        res = _poisson_irls(pdf[features].to_numpy(dtype=float), pdf["_y"].to_numpy(dtype=float))
        if res is None:
            return pd.DataFrame([], columns=schema.names)
        intercept, slopes = res
        return pd.DataFrame([keys + [n, intercept] + [float(b) for b in slopes]], columns=schema.names)

    return data.groupBy(*group_cols).applyInPandas(fit, schema)


def predict_linear(df: DataFrame, coefficients: DataFrame, features: list[str], group_cols=(), out="prediction"):
    """Scores rows with per-group (or, without groups, one-row) linear coefficients."""
    group_cols = list(group_cols)
    joined = df.join(coefficients.drop("n"), group_cols) if group_cols else df.crossJoin(
        F.broadcast(coefficients.drop("n"))
    )
    pred = F.col("intercept")
    for f in features:
        pred = pred + F.col(f"b_{f}") * F.col(f).cast("double")
    return joined.withColumn(out, pred).drop("intercept", *[f"b_{f}" for f in features])


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mae, rmse and r2 (NULL when the labels are constant or absent)."""
    err = F.col(label) - F.col(prediction)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.when(F.min(label) < F.max(label), F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return stats.select(
        "n", "mae", "rmse", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2")
    )


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Packs numeric columns into one ML vector column; a NULL or NaN is an error, not a lost row."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def _fit_pipeline(df: DataFrame, estimator, features: list[str]):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    model = Pipeline(stages=[assembler, estimator]).fit(df)
    fitted = model.stages[-1]
    coefficients = df.sparkSession.createDataFrame(
        [(name, float(v)) for name, v in zip(["intercept", *features], [fitted.intercept, *fitted.coefficients])],
        "term string, estimate double",
    )
    return model, coefficients


def linear_regression(
    df: DataFrame, features: list[str], label: str, reg_param: float = 0.0, max_iter: int = 100
):
    """Spark ML least squares with L2 penalty; returns (pipeline model, coefficient table)."""
    from pyspark.ml.regression import LinearRegression

    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg_param, maxIter=max_iter)
    return _fit_pipeline(df, lr, features)


def glm_regression(
    df: DataFrame,
    features: list[str],
    label: str,
    family: str = "poisson",
    link: str | None = "log",
    reg_param: float = 0.0,
    max_iter: int = 25,
    variance_power: float | None = None,
    link_power: float | None = None,
):
    """Spark ML generalized linear model; returns (pipeline model, coefficient table).

    Tweedie models take ``variance_power`` and ``link_power`` instead of ``link``.
    """
    from pyspark.ml.regression import GeneralizedLinearRegression

    glr = GeneralizedLinearRegression(
        featuresCol="features", labelCol=label, family=family, regParam=reg_param, maxIter=max_iter
    )
    if family == "tweedie":
        if variance_power is not None:
            glr.setVariancePower(variance_power)
        if link_power is not None:
            glr.setLinkPower(link_power)
    elif link is not None:
        glr.setLink(link)
    return _fit_pipeline(df, glr, features)


def shared_slopes(df: DataFrame, features: list[str], label: str, group: str) -> DataFrame:
    """Unpenalised least squares with an intercept for each group and slopes that all groups share.

    The slopes come from the deviations from each group's means, so one
    aggregation of moments per group suffices, whatever the groups' sizes.
    Returns (group, n, intercept, b_<feature>...), without rows if the slopes
    aren't unique. Rows with a NULL feature or label take no part.
    """
    p = len(features)
    data = df.select(
        group, *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y")
    ).dropna(subset=[*features, "_y"])

    def scatter(a: str, b: str) -> Column:
        # A column that is constant within a group adds exactly nothing there.
        varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varies, F.covar_pop(a, b) * F.count(F.lit(1))).otherwise(0.0)

    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    moments = data.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("_my"),
        *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)],
        *[scatter(features[i], features[j]).alias(f"_s{i}_{j}") for i, j in pairs],
        *[scatter(f, "_y").alias(f"_sy{i}") for i, f in enumerate(features)],
    )
    total = moments.agg(*[F.sum(c).alias(c) for c in moments.columns if c.startswith("_s")])
    schema = T.StructType([T.StructField(f"b_{f}", T.DoubleType()) for f in features])

    def solve(batches):
        for pdf in batches:
            out = []
            for r in pdf.dropna().to_dict("records"):
                s = np.array([[r[f"_s{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])
                if _unique_solution(s):
                    out.append(np.linalg.solve(s, [r[f"_sy{i}"] for i in range(p)]))
            yield pd.DataFrame(out, columns=schema.names)

    slopes = total.mapInPandas(solve, schema)
    intercept = F.col("_my")
    for i, f in enumerate(features):
        intercept = intercept - F.col(f"b_{f}") * F.col(f"_m{i}")
    return moments.crossJoin(F.broadcast(slopes)).select(group, "n", intercept.alias("intercept"), *schema.names)
