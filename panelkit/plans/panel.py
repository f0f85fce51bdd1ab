"""The country-by-day panel and the checks of the raw series that feed it.

``master_table`` is the entry stage: it melts the three local series, the WHO
series and the place lookup into one panel of cumulative counts and stores it;
later jobs read the stored panel (see :func:`panel`).

Plan shape: the three local series are melted (narrow), unioned and reduced to
country-days in ONE aggregation with conditional sums, so the full outer joins
of aligning three series never happen. The country dimension is one row per
country and the WHO series one row per country-day, both tiny next to the cells;
Spark broadcasts them when measured small and sort-merges otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.counts import parse_count
from panelkit.functions.dates import day_columns
from panelkit.functions.measures import per_capita
from panelkit.operators.aggregates import country_dimension as _country_dimension
from panelkit.operators.reshape import series_cells
from panelkit.session import workspace
from panelkit.sources import readers, schemas

PANEL_COLUMNS = [
    "CC", "Date", "Country", "Confirmed", "Deaths", "Recovered",
    "Population", "Lat", "Long", "WHOCases",
]
COUNTERS = ["Confirmed", "Deaths", "Recovered", "WHOCases"]
KEY_COLUMNS = ["Country", "Date", "CC"]


def land_series(series: dict[str, DataFrame]) -> DataFrame:
    """All four wide series as long cells: the landing form every series job reads.

    Columns: source, Province, Country, column_name, Date, cell (raw text) and
    value (the parsed count, NULL for NULL or unreadable cells).
    """
    return reduce(
        DataFrame.unionByName,
        [
            series_cells(series[t], t, schemas.province_column(t)).withColumn(
                "value", parse_count("cell")
            )
            for t in schemas.ALL_SERIES
            if t in series
        ],
    )


def landed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed long cells of ``data_dir``, melted and stored once per session.

    Stored partitioned by source, so jobs that need only the WHO series or only
    the local series prune the rest at the scan.
    """
    ws = workspace(spark)
    stored = ws.current("series_landed", scope=data_dir)
    if stored is None:
        wide = readers.read_all_series(spark, data_dir)
        stored = ws.store(land_series(wide), "series_landed", scope=data_dir, partition_by=["source"])
    return stored


def master_from_cells(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Merge landed cells and the lookup into the panel.

    Per Country and Date each counter is the sum of its series' counted cells
    (NULL when none counts); code, population and centroid come from the
    lookup's country-level rows of that exact name; WHOCases sums the WHO cells
    of names that the lookup maps to the row's code.
    """
    counted = cells.where(F.col("value").isNotNull())
    counts = (
        counted.where(F.col("source").isin(*schemas.LOCAL_SERIES))
        .groupBy("Country", "Date")
        .agg(
            *[
                F.sum(F.when(F.col("source") == t, F.col("value"))).alias(m)
                for t, m in schemas.SERIES_MEASURE.items()
            ]
        )
    )
    dim = _country_dimension(lookup)
    with_dim = counts.join(dim, "Country", "left")
    # WHO cells are summed per name and day before meeting the dimension, so
    # the join sees one row per country-day however many cells a country has.
    who = (
        counted.where(F.col("source") == schemas.WHO_SERIES)
        .groupBy("Country", "Date")
        .agg(F.sum("value").alias("_who"))
        .join(dim.select("CC", "Country"), "Country")
        .groupBy("CC", "Date")
        .agg(F.sum("_who").alias("WHOCases"))
    )
    return with_dim.join(who, ["CC", "Date"], "left").select(*PANEL_COLUMNS)


def build_master_table(series: dict[str, DataFrame], lookup: DataFrame) -> DataFrame:
    """The panel straight from wide series DataFrames (see :func:`master_from_cells`)."""
    return master_from_cells(land_series(series), lookup)


def publish_panel(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the newest panel of ``data_dir``, which all later jobs read.

    Tables that other jobs derived from an earlier panel or earlier series are
    out of date from then on and are built again when next needed.
    """
    path = workspace(spark).write(rows, "master_table")
    workspace(spark).publish({("master_table", data_dir): path}, outdated=data_dir)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView("master_table")
    return stored


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from the raw tables and publish it as the newest version."""
    cells = land_series(readers.read_all_series(spark, data_dir))
    lookup = readers.read_place_lookup(spark, data_dir)
    return publish_panel(spark, data_dir, master_from_cells(cells, lookup))


def master_table_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Build the panel from the published CSV files below ``csv_dir`` and store it as the newest version."""
    series = {t: readers.read_source_csv(spark, csv_dir, t) for t in schemas.ALL_SERIES}
    built = build_master_table(series, readers.read_source_csv(spark, csv_dir, "place_lookup"))
    return publish_panel(spark, csv_dir, built)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel for ``data_dir``, built on first use."""
    stored = workspace(spark).current("master_table", scope=data_dir)
    return stored if stored is not None else master_table(spark, data_dir)


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country code and name: total population and mean centroid."""
    return _country_dimension(readers.read_place_lookup(spark, data_dir)).select(
        "CC", "Country", "Population", "Lat", "Long"
    )


def series_long_from_cells(cells: DataFrame) -> DataFrame:
    """Counted cells summed per source, Province, Country and Date."""
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("source", "Province", "Country", "Date")
        .agg(F.sum("value").alias("value"))
    )


def series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw series melted to one row per source, place and day with its summed count."""
    return series_long_from_cells(landed_cells(spark, data_dir))


def series_cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day cell of every series as raw text, NULL cells included."""
    return landed_cells(spark, data_dir).select("source", "Province", "Country", "Date", "cell")


def unparsable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: the non-NULL day cells that do not read as numbers.

    These are exactly the cells whose parsed value is NULL although the text is
    not, so they are the cells that every count leaves out.
    """
    return (
        landed_cells(spark, data_dir)
        .where(F.col("cell").isNotNull() & F.col("value").isNull())
        .select("source", "Province", "Country", "column_name", "cell")
    )


def series_quality(df: DataFrame, cells: DataFrame, source: str) -> DataFrame:
    """One row of row-level and cell-level checks of a wide series.

    Row counts come from the wide table (repeated rows are identical in every
    column); cell counts come from its landed cells, as one aggregate each.
    """
    days = day_columns(df.columns)
    rows = (
        df.groupBy(*df.columns)
        .count()
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.count(F.lit(1))).alias("repeated_rows"),
        )
    )
    stats = cells.where(F.col("source") == source).agg(
        F.count(F.when(F.col("cell").isNull(), 1)).alias("null_cells"),
        F.count(F.when(F.col("cell").isNotNull() & F.col("value").isNull(), 1)).alias("bad_cells"),
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("counted_cells"),
    )
    return rows.crossJoin(stats).select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.lit(len(days)).cast("bigint").alias("day_columns"),
        F.lit(min(d for _, d in days)).alias("first_day"),
        F.lit(max(d for _, d in days)).alias("last_day"),
        "null_cells", "bad_cells", "counted_cells",
    )


def series_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw series: rows, repeated rows, day columns and NULL, unreadable and counted cells."""
    series = readers.read_all_series(spark, data_dir)
    cells = landed_cells(spark, data_dir)
    return reduce(
        DataFrame.unionByName, [series_quality(series[t], cells, t) for t in schemas.ALL_SERIES]
    )


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series country names that no country-level lookup row carries, with row counts."""
    series = readers.read_all_series(spark, data_dir)
    lookup = readers.read_place_lookup(spark, data_dir)
    known = lookup.where(F.col("Province_State").isNull()).select(
        F.col("Country_Region").alias("Country")
    ).distinct()
    per_source = [
        series[t]
        .groupBy(F.col("Country_Region").alias("Country"))
        .count()
        .select(F.lit(t).alias("source"), "Country", F.col("count").alias("rows"))
        for t in schemas.ALL_SERIES
    ]
    return reduce(DataFrame.unionByName, per_source).join(known, "Country", "left_anti").select(
        "source", "Country", "rows"
    )


def who_local_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """WHO count against the local confirmed count per country-day of the panel."""
    p = panel(spark, data_dir).where(
        F.col("CC").isNotNull() & F.col("Confirmed").isNotNull() & F.col("WHOCases").isNotNull()
    )
    return p.select(
        "CC", "Country", "Date", "Confirmed", "WHOCases",
        (F.col("WHOCases") - F.col("Confirmed")).alias("gap"),
        F.when(F.col("Confirmed") != 0, F.col("WHOCases").cast("double") / F.col("Confirmed")).alias("ratio"),
    )


def province_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments of every place's melted series (previous reported day)."""
    long = series_long(spark, data_dir)
    w = Window.partitionBy("source", "Province", "Country").orderBy("Date")
    return long.select(
        "source", "Province", "Country", "Date", "value",
        (F.col("value") - F.lag("value", 1).over(w)).alias("change"),
    )


def population_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """A country's own population against the totals of its provinces and counties."""
    lookup = readers.read_place_lookup(spark, data_dir)
    province = F.col("Province_State").isNotNull()
    county = F.col("Admin2").isNotNull()
    return (
        lookup.groupBy(F.col("Country_Region").alias("Country"))
        .agg(
            F.sum(F.when(~province, F.col("Population"))).alias("country_population"),
            F.sum(F.when(province & ~county, F.col("Population"))).alias("province_population"),
            F.sum(F.when(county, F.col("Population"))).alias("county_population"),
            F.max(province.cast("int")).alias("_has_province"),
        )
        .where(F.col("_has_province") == 1)
        .drop("_has_province")
    )


def double_reported_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days that a series reports both as a whole and by province, so the panel counts them twice."""
    whole = F.col("Province").isNull()
    return (
        landed_cells(spark, data_dir)
        .where(F.col("source").isin(*schemas.LOCAL_SERIES))
        .groupBy("source", "Country", "Date")
        .agg(
            F.sum(F.when(whole, F.col("value"))).alias("country_value"),
            F.sum(F.when(~whole, F.col("value"))).alias("province_value"),
        )
        .dropna(subset=["country_value", "province_value"])
        .withColumn("gap", F.col("province_value") - F.col("country_value"))
    )


def province_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel by province, for those that both a series and the lookup name, with counts per 1,000 people."""
    counts = (
        landed_cells(spark, data_dir)
        .where(F.col("source").isin(*schemas.LOCAL_SERIES) & F.col("value").isNotNull())
        .groupBy("Province", "Country", "Date")
        .agg(
            *[
                F.sum(F.when(F.col("source") == t, F.col("value"))).alias(m)
                for t, m in schemas.SERIES_MEASURE.items()
            ]
        )
    )
    provinces = (
        readers.read_place_lookup(spark, data_dir)
        .where(F.col("Province_State").isNotNull() & F.col("Admin2").isNull())
        .groupBy(F.col("Province_State").alias("Province"), F.col("Country_Region").alias("Country"))
        .agg(
            F.min("iso2").alias("CC"),
            F.sum("Population").alias("Population"),
            F.avg("Lat").alias("Lat"),
            F.avg("Long_").alias("Long"),
        )
    )
    return counts.join(provinces, ["Province", "Country"]).select(
        "CC", "Country", "Province", "Date", "Confirmed", "Deaths", "Recovered", "Population", "Lat", "Long",
        per_capita("Confirmed", "Population").alias("NumInfectionsPer1000"),
        per_capita("Deaths", "Population").alias("NumDeathsPer1000"),
    )
