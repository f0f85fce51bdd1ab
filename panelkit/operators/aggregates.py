"""Grouped aggregations of panels and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sums per key (NULLs skipped, NULL if all NULL); partial sums combine map-side."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def mean_by_key(df: DataFrame, keys: list[str], measure: str, out: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(measure).alias(out or measure))


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def country_dimension(lookup: DataFrame) -> DataFrame:
    """One row per country code and name from the lookup's country-level rows.

    Province and county rows are ignored. Population is summed and the centroid
    averaged over the rows, NULLs skipped; a stored 0.0 counts as a value.
    """
    return (
        lookup.where(F.col("Province_State").isNull())
        .groupBy(F.col("iso2").alias("CC"), F.col("Country_Region").alias("Country"))
        .agg(
            F.sum("Population").alias("Population"),
            F.avg("Lat").alias("Lat"),
            F.avg("Long_").alias("Long"),
        )
    )


def attach_global_min(df: DataFrame, col: str, out: str) -> DataFrame:
    """Put the table-wide minimum of ``col`` on every row.

    The minimum is a one-row aggregate joined back, so it stays in the plan and
    nothing is collected; a single row is always safe to broadcast.
    """
    lowest = df.agg(F.min(col).alias(out))
    return df.crossJoin(F.broadcast(lowest))


def entity_summary(df: DataFrame, key: str, peaks: list[str], means: list[str]) -> DataFrame:
    """Per entity: the maximum of each peak column and the mean of each mean column."""
    return df.groupBy(key).agg(
        *[F.max(c).alias(c) for c in peaks], *[F.avg(c).alias(c) for c in means]
    )
