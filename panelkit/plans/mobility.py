"""Mobility analyses: the country-day index, the feature table and its reports.

The mobility report is the large input (millions of rows per unit of scale,
one country up to a third of them). Every reduction of it is an algebraic
aggregate (sum, count, avg, min, max), so partial aggregation runs before each
shuffle and a hot country is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.measures import composite_index
from panelkit.operators.windows import first_per_key
from panelkit.plans.panel import COUNTERS, panel
from panelkit.session import workspace
from panelkit.sources import readers
from panelkit.sources.schemas import MOBILITY_MEASURES

FEATURE_COLUMNS = (
    ["CC", "Country", "Date", "mobility", "mobility_week", "mobility_month"]
    + [f"{c}{s}" for c in ["Confirmed", "Deaths", "Recovered", "WHOCases"]
       for s in ["", "_change", "_week", "_month"]]
)
WEEK_ROWS, MONTH_ROWS = 7, 31


def mobility_index():
    """A report row's index: the plain sum of its six measures, NULL if any is NULL."""
    return composite_index(MOBILITY_MEASURES)


def build_country_day_mobility(report: DataFrame) -> DataFrame:
    """Mean index of all rows per country code and day (NULL indexes skipped)."""
    return report.groupBy(
        F.col("country_region_code").alias("CC"), F.col("date").alias("Date")
    ).agg(F.avg(mobility_index()).alias("mobility"))


def country_day_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """One composite mobility index per country code and day."""
    return build_country_day_mobility(readers.read_mobility_report(spark, data_dir))


def build_mobility_features(cases: DataFrame, mobility: DataFrame) -> DataFrame:
    """The 22-column feature table: panel + mobility, daily changes, 7- and 31-row aggregates.

    Missing mobility is 0 before the rolling means; counters and their changes
    become 0 only after the windows, so one NULL counter voids two changes. All
    windows share one partitioning and order, hence one shuffle and one sort.
    """
    joined = cases.join(mobility, ["CC", "Date"], "left").fillna(0.0, subset=["mobility"])
    order = Window.partitionBy("CC", "Country").orderBy("Date")
    week = order.rowsBetween(-(WEEK_ROWS - 1), Window.currentRow)
    month = order.rowsBetween(-(MONTH_ROWS - 1), Window.currentRow)
    changed = joined.withColumns(
        {f"{c}_change": F.col(c) - F.lag(c, 1).over(order) for c in COUNTERS}
    )
    rolled = changed.withColumns(
        {
            "mobility_week": F.avg("mobility").over(week),
            "mobility_month": F.avg("mobility").over(month),
            **{f"{c}_week": F.sum(f"{c}_change").over(week) for c in COUNTERS},
            **{f"{c}_month": F.sum(f"{c}_change").over(month) for c in COUNTERS},
        }
    )
    zero_cols = [f"{c}{s}" for c in COUNTERS for s in ["", "_change", "_week", "_month"]]
    return rolled.fillna(0, subset=zero_cols).select(
        *[F.col(c).cast("double") if c.startswith("mobility") else F.col(c) for c in FEATURE_COLUMNS]
    )


def mobility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the stored panel and the report, and store it."""
    built = build_mobility_features(panel(spark, data_dir), country_day_mobility(spark, data_dir))
    return workspace(spark).store(built, "mobility_features", scope=data_dir)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of this session for ``data_dir``, built on first use."""
    stored = workspace(spark).current("mobility_features", scope=data_dir)
    return stored if stored is not None else mobility_features(spark, data_dir)


def mobility_ranking(spark: SparkSession, data_dir: str, min_confirmed: int = 5000) -> DataFrame:
    """Countries whose peak Confirmed exceeds ``min_confirmed``, least mobile first."""
    summary = features(spark, data_dir).groupBy("Country").agg(
        *[F.max(c).alias(c) for c in COUNTERS], F.avg("mobility").alias("mobility")
    )
    return (
        summary.where(F.col("Confirmed") > min_confirmed)
        .select("Country", "Confirmed", "Deaths", "Recovered", "WHOCases", "mobility")
        .orderBy("mobility", "Country")
    )


def country_change_series(
    spark: SparkSession, data_dir: str, country: str = "New Valdoria"
) -> DataFrame:
    """One country's non-negative daily case changes with its death and recovery changes."""
    return (
        features(spark, data_dir)
        .where((F.col("Country") == country) & (F.col("Confirmed_change") >= 0))
        .select("Date", "CC", "Confirmed_change", "Deaths_change", "Recovered_change")
        .orderBy(F.col("Date").desc())
    )


def subregion_mobility_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and day: the index of its distinct rows, with trailing 7- and 31-row means.

    The report is hash-partitioned by place once; de-duplication, the per-day
    mean and the per-place windows all reuse that partitioning, so the job
    shuffles the report a single time. A place has one row per day, so no
    place is a hot key even when its country is.
    """
    report = readers.read_mobility_report(spark, data_dir)
    by_place = report.repartition("place_id").dropDuplicates()
    daily = by_place.groupBy("place_id", "date").agg(F.avg(mobility_index()).alias("index"))
    order = Window.partitionBy("place_id").orderBy("date")
    return daily.select(
        "place_id", "date", "index",
        F.avg("index").over(order.rowsBetween(-(WEEK_ROWS - 1), 0)).alias("index_week"),
        F.avg("index").over(order.rowsBetween(-(MONTH_ROWS - 1), 0)).alias("index_month"),
    )


def mobility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: rows, repeated rows, places, days, rows without an index, first and last day.

    One shuffle co-locates each place's rows; exact duplicates and per-place
    figures are then reduced where they are, and only one row per place and
    per country-day crosses the network again.
    """
    report = readers.read_mobility_report(spark, data_dir).withColumnRenamed(
        "country_region_code", "CC"
    )
    any_null = F.greatest(*[F.col(m).isNull().cast("int") for m in MOBILITY_MEASURES])
    located = report.repartition("CC", "place_id")
    groups = located.groupBy(*located.columns).agg(F.count(F.lit(1)).alias("n"))
    # One row per place and day feeds both branches below, so they share the
    # single shuffle of the report instead of scanning it twice.
    place_days = groups.groupBy("CC", "place_id", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("n") * any_null).alias("null_index_rows"),
    )
    per_place = place_days.groupBy("CC", "place_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_index_rows").alias("null_index_rows"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    per_cc = per_place.groupBy("CC").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("places"),
        F.sum("null_index_rows").alias("null_index_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    # Counting days through their row totals keeps this branch on the same
    # shuffled input as the per-place branch (a pruned, narrower branch would
    # re-read and re-shuffle the report).
    days = place_days.groupBy("CC", "date").agg(F.sum("rows").alias("_r")).groupBy("CC").agg(
        F.count(F.when(F.col("_r") > 0, 1)).alias("days")
    )
    return per_cc.join(days, "CC").select(
        "CC", "rows", "repeated_rows", "places", "days", "null_index_rows", "first_day", "last_day"
    )


def world_daily_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals of every counter's daily change per day."""
    return features(spark, data_dir).groupBy("Date").agg(
        F.count(F.lit(1)).alias("countries"),
        *[F.sum(f"{c}_change").alias(f"{c}_change") for c in COUNTERS],
    )


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the day its trailing 7-row sum of new cases peaked (earliest on ties)."""
    best = first_per_key(
        features(spark, data_dir),
        ["CC", "Country"],
        [F.col("Confirmed_week").desc(), F.col("Date").asc()],
    )
    return best.select("CC", "Country", "Date", "Confirmed_week")


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table rolled up to weeks (starting Monday) per country.

    New cases, deaths and recoveries are the sums of the daily changes; the
    counters are the week's last reported values; mobility is the mean.
    """
    f = features(spark, data_dir).withColumn("Week", F.date_trunc("week", "Date").cast("date"))
    return f.groupBy("CC", "Country", "Week").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("Confirmed_change").alias("new_confirmed"),
        F.sum("Deaths_change").alias("new_deaths"),
        F.sum("Recovered_change").alias("new_recovered"),
        F.max_by("Confirmed", "Date").alias("Confirmed"),
        F.max_by("Deaths", "Date").alias("Deaths"),
        F.avg("mobility").alias("mobility"),
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country-day: week-over-week growth of new cases and the implied doubling time.

    ``growth_factor`` is this row's trailing 7-row sum of new cases over the
    same sum 7 rows earlier (NULL when that is 0 or absent); while it exceeds
    1, ``doubling_days`` = 7 * ln 2 / ln(growth_factor). One window pass over
    each country's days.
    """
    order = Window.partitionBy("CC", "Country").orderBy("Date")
    f = features(spark, data_dir).select(
        "CC", "Country", "Date", "Confirmed_week",
        F.lag("Confirmed_week", WEEK_ROWS).over(order).alias("previous_week"),
    )
    growth = F.when(F.col("previous_week") > 0, F.col("Confirmed_week") / F.col("previous_week"))
    return f.withColumn("growth_factor", growth).withColumn(
        "doubling_days",
        F.when(F.col("growth_factor") > 1, F.lit(WEEK_ROWS * 0.6931471805599453) / F.log(F.col("growth_factor"))),
    )
