"""CSV exports of the stored results, verified by reading them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.plans.mobility import features
from panelkit.plans.panel import panel
from panelkit.plans.proximity import edges
from panelkit.session import workspace
from panelkit.sources.readers import csv_scan, csv_sink


def column_summary(df: DataFrame, export: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs and, if it is numeric, the sum of its values; one aggregation."""
    columns = []
    for position, field in enumerate(df.schema.fields, 1):
        numeric = isinstance(field.dataType, T.NumericType)
        total = F.sum(F.col(field.name).cast("double")) if numeric else F.lit(None).cast("double")
        columns.append(
            F.struct(
                F.lit(export).alias("export"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(field.name).isNull()).alias("nulls"),
                total.alias("total"),
            )
        )
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def exported(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The newest export ``name`` (panel, edges or features) as its files hold it, all columns as text."""
    path = workspace(spark).current_paths((f"csv_{name}", data_dir))[0]
    return None if path is None else csv_scan(spark, path)


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export panel, proximity edges and feature table as CSV; describe each column as the files hold it.

    Every run writes new folders and, once all three are complete, makes them
    the current exports in one step. Readers of the files before are not
    disturbed; :func:`exported` finds the current ones.
    """
    exports = {
        "panel": panel(spark, data_dir),
        "edges": edges(spark, data_dir),
        "features": features(spark, data_dir),
    }
    ws = workspace(spark)
    paths, summaries = {}, []
    for name, df in exports.items():
        path = ws.new_path("csv", name, ws.lasting_dir())
        csv_sink(df, path)
        paths[f"csv_{name}", data_dir] = path
        summaries.append(column_summary(csv_scan(spark, path, df.schema), name))
    ws.publish(paths)
    return reduce(DataFrame.unionByName, summaries)
