"""Correlation between case and mobility features, and densities of daily changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.stats import (
    correlation_matrix,
    grouped_average_ranks,
    kernel_density,
    pearson_entries,
)
from panelkit.plans.mobility import features
from panelkit.sources import readers
from panelkit.sources.schemas import MOBILITY_MEASURES, MOBILITY_PLACES

DEFAULT_COUNTRY = "New Valdoria"
MOBILITY_FEATURES = ["mobility", "mobility_week", "mobility_month"]


def measure_columns(measure: str) -> list[str]:
    """The six columns correlated for a measure: its month, week and change, then mobility."""
    return [f"{measure}_month", f"{measure}_week", f"{measure}_change", *MOBILITY_FEATURES]


def feature_correlations(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """{Confirmed, Deaths} x {pearson, spearman} matrices over the given feature rows.

    The nine distinct columns are ranked once (windows per group when grouped)
    and all 144 entries per group come from a single aggregation.
    """
    measures = ["Confirmed", "Deaths"]
    cols = list(dict.fromkeys(c for m in measures for c in measure_columns(m)))
    data = rows.select(*group_cols, *cols)
    if group_cols:
        ranked = grouped_average_ranks(data, cols, group_cols)
    else:
        ranked = grouped_average_ranks(data.withColumn("_all", F.lit(1)), cols, ["_all"]).drop("_all")
    entries = []
    for m in measures:
        six = measure_columns(m)
        for method in ["pearson", "spearman"]:
            source = (lambda c: c) if method == "pearson" else (lambda c: f"_r_{c}")
            entries += [((m, method), a, b, source(a), source(b)) for a in six for b in six]
    out = pearson_entries(ranked, entries, ("measure", "method"), group_cols)
    return out.select(*group_cols, "measure", "method", "col_a", "col_b", "corr")


def _qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir).where(F.col("Confirmed_change") >= 0)


def mobility_correlation(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's 144 correlation entries between case or death features and mobility."""
    rows = _qualifying(spark, data_dir).where(F.col("Country") == country)
    return feature_correlations(rows, [])


def mobility_correlation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrices of :func:`mobility_correlation` for every country in one pass."""
    return feature_correlations(_qualifying(spark, data_dir), ["Country"])


def place_measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman matrices of the six raw mobility measures over all complete rows."""
    report = readers.read_mobility_report(spark, data_dir).dropna(subset=MOBILITY_MEASURES)
    parts = [
        correlation_matrix(report, MOBILITY_MEASURES, method, names=MOBILITY_PLACES).select(
            F.lit(method).alias("method"), "col_a", "col_b", "corr"
        )
        for method in ["pearson", "spearman"]
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each country's non-negative daily case changes on a 100-point grid."""
    return kernel_density(_qualifying(spark, data_dir), "Confirmed_change", ["Country"])


def label_density(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Kernel density of one country's prediction label (its non-negative daily case changes)."""
    rows = _qualifying(spark, data_dir).where(F.col("Country") == country)
    return kernel_density(rows, "Confirmed_change")


def lagged_correlation(rows: DataFrame, x: str, y: str, max_lag: int, keys: list[str]) -> DataFrame:
    """Per entity and lag k in 0..max_lag: Pearson correlation of ``x`` on day t with ``y`` on day t + k.

    Each row is paired with the same entity's row k calendar days later by an
    equi-join on (entity, day); the rows grow by the fixed factor max_lag + 1,
    never quadratically. Keys compare NULL-safely, so a NULL code is one entity.
    """
    left = rows.select(*keys, "Date", F.col(x).cast("double").alias("_x"),
                       F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    left = left.withColumn("_day", F.date_add("Date", F.col("lag")))
    right = rows.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("Date").alias("_rday"),
                        F.col(y).cast("double").alias("_y"))
    cond = [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys] + [left["_day"] == right["_rday"]]
    pairs = left.join(right, cond)
    stats = pairs.groupBy(*keys, "lag").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("_x", "_y").alias("_c"),
        F.when(F.min("_x") < F.max("_x"), F.var_pop("_x")).alias("_vx"),
        F.when(F.min("_y") < F.max("_y"), F.var_pop("_y")).alias("_vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(
        *keys, F.col("lag").cast("int").alias("lag"), "n",
        F.when(defined, F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("corr"),
    )


def mobility_case_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = 21) -> DataFrame:
    """Per country: correlation of the mobility index with daily new cases 0 to ``max_lag`` days later.

    Mobility acts on infections with an incubation delay, so the lag with the
    strongest (negative) correlation estimates that delay per country.
    """
    f = features(spark, data_dir)
    out = lagged_correlation(f, "mobility", "Confirmed_change", max_lag, ["CC", "Country"])
    return out.select("Country", "CC", "lag", "n", "corr")
