"""Analyses of the stored panel: first-death order, rates, rankings, snapshots.

Every job reads the stored panel (one row per country-day). Per-country windows
partition by country, whose rows are bounded by the day span; rankings use
``orderBy().limit()``, which keeps k rows per partition before the final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.measures import days_since, per_capita, safe_rate
from panelkit.operators.aggregates import attach_global_min
from panelkit.operators.ranking import top_k
from panelkit.operators.windows import first_per_key
from panelkit.plans.panel import COUNTERS, panel


def first_day_order(cases: DataFrame, measure: str, since_col: str) -> DataFrame:
    """Each country's first day with ``measure > 0`` and whole days since the first anywhere.

    The measure is summed per Country and Date first; NULL never qualifies.
    """
    daily = (
        cases.groupBy("Country", "Date")
        .agg(F.sum(measure).alias(measure))
        .where(F.col(measure) > 0)
    )
    first = daily.groupBy("Country").agg(
        F.min("Date").alias("Date"), F.min_by(measure, "Date").alias(measure)
    )
    return attach_global_min(first, "Date", "_origin").select(
        "Country", "Date", measure, days_since("Date", "_origin").cast("int").alias(since_col)
    )


def first_death_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries by the day of their first reported death, with days since the first anywhere (DSFD)."""
    return first_day_order(panel(spark, data_dir), "Deaths", "DSFD")


def first_case_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries by the day of their first confirmed case, with days since the first anywhere (DSFC)."""
    return first_day_order(panel(spark, data_dir), "Confirmed", "DSFC")


def first_death_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-death date: countries with their first death that day, and so far.

    The running total is a window over one row per distinct date; the dates lie
    in the fixed reporting span, so that single ordered partition stays small.
    """
    firsts = first_death_order(spark, data_dir)
    per_day = firsts.groupBy("Date").agg(F.count(F.lit(1)).alias("new_countries"))
    running = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "Date", "new_countries", F.sum("new_countries").over(running).alias("total_countries")
    )


def with_rates(cases: DataFrame) -> DataFrame:
    """Death and recovery rates; 0 when Confirmed is 0, NULL when an operand is NULL."""
    return cases.select(
        "Country", "Date", "CC", "Confirmed", "Recovered", "Deaths",
        safe_rate("Recovered", "Confirmed").alias("RecoveryRate"),
        safe_rate("Deaths", "Confirmed").alias("DeathRate"),
    )


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death and recovery rate of every country-day of the panel."""
    return with_rates(panel(spark, data_dir))


def latest_rows(cases: DataFrame) -> DataFrame:
    """Each country's row with the greatest Date; ties go to the smallest CC, NULL last."""
    return first_per_key(cases, ["Country"], [F.col("Date").desc(), F.col("CC").asc_nulls_last()])


def latest_country_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest panel row of every country, NULL counters included."""
    return latest_rows(panel(spark, data_dir))


def rate_ranking(
    cases: DataFrame, rate: str, count: str, min_confirmed: int, k: int
) -> DataFrame:
    latest = latest_rows(with_rates(cases)).where(F.col("Confirmed") > min_confirmed)
    ranked = top_k(latest, [F.col(rate).desc_nulls_last(), F.col("Country").asc()], k)
    return ranked.select("rank", "Country", "Confirmed", count, rate)


def death_rate_ranking(
    spark: SparkSession, data_dir: str, min_confirmed: int = 10000, k: int = 20
) -> DataFrame:
    """Top k countries by latest death rate among those with more than ``min_confirmed`` cases."""
    return rate_ranking(panel(spark, data_dir), "DeathRate", "Deaths", min_confirmed, k)


def recovery_rate_ranking(
    spark: SparkSession, data_dir: str, min_confirmed: int = 10000, k: int = 20
) -> DataFrame:
    """Top k countries by latest recovery rate among those with more than ``min_confirmed`` cases."""
    return rate_ranking(panel(spark, data_dir), "RecoveryRate", "Recovered", min_confirmed, k)


def global_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals per day and the world death and recovery rates (ratios of sums)."""
    world = panel(spark, data_dir).groupBy("Date").agg(
        F.sum("Confirmed").alias("Confirmed"),
        F.sum("Recovered").alias("Recovered"),
        F.sum("Deaths").alias("Deaths"),
    )
    return world.select(
        "Date", "Confirmed", "Recovered", "Deaths",
        safe_rate("Deaths", "Confirmed").alias("DeathRate"),
        safe_rate("Recovered", "Confirmed").alias("RecoveryRate"),
    )


def per_capita_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per 1,000 inhabitants for every country-day (double precision)."""
    return panel(spark, data_dir).select(
        "Country", "Date", "CC", "Confirmed", "Population",
        per_capita("Confirmed", "Population").alias("NumInfectionsPer1000"),
    )


def per_capita_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k countries by latest confirmed cases per 1,000 inhabitants."""
    latest = latest_rows(panel(spark, data_dir)).select(
        "Country", "Confirmed", "Population",
        per_capita("Confirmed", "Population").alias("NumInfectionsPer1000"),
    ).where(F.col("NumInfectionsPer1000").isNotNull())
    ranked = top_k(latest, [F.col("NumInfectionsPer1000").desc(), F.col("Country").asc()], k)
    return ranked.select("rank", "Country", "Confirmed", "Population", "NumInfectionsPer1000")


def negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days where a cumulative counter falls below its previous row's value.

    One window pass computes every counter's previous value; a four-way
    generator then turns the counters into rows.
    """
    w = Window.partitionBy("Country", "CC").orderBy("Date")
    cases = panel(spark, data_dir)
    prev = cases.select(
        "Country", "CC", "Date",
        *[F.struct(F.lit(c).alias("counter"), F.lag(c, 1).over(w).alias("previous"),
                   F.col(c).alias("value")).alias(f"_{c}") for c in COUNTERS],
    )
    long = prev.select(
        "Country", "CC", "Date", F.inline(F.array(*[F.col(f"_{c}") for c in COUNTERS]))
    )
    return long.where(F.col("value") < F.col("previous")).select(
        "Country", "CC", "Date", "counter", "previous", "value",
        (F.col("value") - F.col("previous")).alias("change"),
    )
