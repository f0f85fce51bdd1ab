"""The panel's local counters from daily report files, and the lines that were kept out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.daily_reports import COUNTS, read_daily_reports


def daily_report_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's counts per day, summed over the lines that fit the record type."""
    fit = read_daily_reports(spark, folder).where(F.col("reason").isNull())
    return fit.groupBy(F.col("Country_Region").alias("Country"), F.col("report_day").alias("Date")).agg(
        *[F.sum(c).alias(c) for c in COUNTS]
    )


def rejected_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that don't fit, with the day of their file, the reason and their full text."""
    unfit = read_daily_reports(spark, folder).where(F.col("reason").isNotNull())
    return unfit.select(F.col("report_day").alias("Date"), "reason", "line")
