"""Keeps the stored panel, proximity edges and feature table up to date as new days arrive.

Each run gets some whole days of the wide series and of the mobility report. It
finds what earlier runs stored, replaces those days, and writes new versions of
all tables; one record then makes them current together. A run that stops
before that record leaves the earlier versions as they were, and can be repeated.

Earlier days of the report and of the series are never read again. Features are
computed anew only where the new days can change them: in the rows from the
first new day on, up to the longest window behind the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import day_columns
from panelkit.plans.cases import latest_rows
from panelkit.plans.mobility import MONTH_ROWS, build_country_day_mobility, build_mobility_features
from panelkit.plans.panel import build_master_table
from panelkit.plans.proximity import build_country_edges
from panelkit.session import Workspace


def _replace_days(stored: DataFrame | None, arrived: DataFrame, days: DataFrame) -> DataFrame:
    if stored is None:
        return arrived
    return arrived.unionByName(stored.join(days, "Date", "left_anti"))


def _number(date_order: Column) -> Column:
    return F.row_number().over(Window.partitionBy("CC", "Country").orderBy(date_order))


def _refreshed_features(features: DataFrame | None, panel: DataFrame, mobility: DataFrame, first, last) -> DataFrame:
    """The feature table after the days ``first`` to ``last`` of panel or mobility changed.

    A row depends on as many rows before it as the longest window has, so that
    many rows are needed before the first new day and change after the last.
    """
    if features is None or first is None:
        return build_mobility_features(panel, mobility) if features is None else features
    date = F.col("Date")
    before = panel.where(date < first).withColumn("k", _number(date.desc())).where(F.col("k") <= MONTH_ROWS)
    after = panel.where(date > last).withColumn("k", _number(date.asc())).where(F.col("k") <= MONTH_ROWS)
    around = before.unionByName(after).drop("k").unionByName(panel.where(date.between(first, last)))
    later = features.where(date > last).withColumn("k", _number(date.asc())).where(F.col("k") > MONTH_ROWS)
    return (
        features.where(date < first)
        .unionByName(build_mobility_features(around, mobility).where(date >= first))
        .unionByName(later.drop("k"))
    )


def refresh_tables(
    store: Workspace,
    name: str,
    series: dict[str, DataFrame],
    report: DataFrame,
    lookup: DataFrame,
    max_km: float = 700,
) -> DataFrame:
    """Take in whole days of ``series`` and ``report``; return the new feature table.

    ``name`` names the data set, as the data folder does in other jobs, which
    read the same tables. The first run builds them. Days may arrive in any
    order and more than once; the newest delivery of a day counts. Series and
    report may cover different days. Runs on one store follow one another. Past
    days keep the codes, populations and centroids that the lookup had then.
    """
    spark = store.spark
    keys = {
        "panel": ("master_table", name),
        "mobility": ("country_day_mobility", name),
        "features": ("mobility_features", name),
        "edges": ("country_edges", f"{name}|{max_km}"),
    }
    paths = dict(zip(keys, store.current_paths(*keys.values()), strict=True))
    old = {table: None if path is None else spark.read.parquet(path) for table, path in paths.items()}

    def write(table: str, df: DataFrame) -> DataFrame:
        paths[table] = store.write(df, keys[table][0])
        return spark.read.parquet(paths[table])

    counted = sorted({day for wide in series.values() for _, day in day_columns(wide.columns)})
    counted_days = spark.createDataFrame([(day,) for day in counted], "Date date")
    moved = build_country_day_mobility(report)
    moved_days = report.select(F.col("date").alias("Date")).distinct()

    panel = write("panel", _replace_days(old["panel"], build_master_table(series, lookup), counted_days))
    mobility = write("mobility", _replace_days(old["mobility"], moved, moved_days))
    first, last = counted_days.union(moved_days).agg(F.min("Date"), F.max("Date")).first()
    write("edges", build_country_edges(latest_rows(panel), max_km))
    features = write("features", _refreshed_features(old["features"], panel, mobility, first, last))
    store.publish({keys[table]: path for table, path in paths.items()}, outdated=name)
    return features
