"""New cases and deaths per country and day, with the known faults of the reports mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.counts import parse_count
from panelkit.functions.dates import day_columns
from panelkit.operators.repair import carried_forward, name_key, never_falling
from panelkit.sources import readers


def mended_totals(series: DataFrame, names: DataFrame, days: list[dt.date]) -> DataFrame:
    """(Country, totals): each country's running totals over ``days``, never falling.

    ``names`` (key, Country) gives the one spelling of every country. Repeated rows
    count once, gaps keep the last count, and a country that is reported as a
    whole isn't also summed over its provinces.
    """
    column = {day: F.col(name) for name, day in day_columns(series.columns)}
    cells = F.array(*[column.get(day, F.lit(None).cast("string")) for day in days])
    rows = (
        series.select(name_key("Country_Region").alias("key"), "Province_State", cells.alias("cells"))
        .join(names, "key")
        .select("Country", "Province_State", "cells")
        .distinct()
    )
    counts = rows.select(
        "Country",
        F.col("Province_State").isNull().alias("whole"),
        F.posexplode(carried_forward(F.transform("cells", parse_count))).alias("day", "count"),
    )
    per_day = counts.groupBy("Country", "day").agg(
        F.coalesce(F.sum(F.when(F.col("whole"), F.col("count"))), F.sum("count")).alias("count")
    )
    # One short array per country: as many entries as there are days.
    in_order = F.array_sort(F.collect_list(F.struct("day", "count")))
    totals = per_day.groupBy("Country").agg(in_order.alias("counts"))
    return totals.select("Country", never_falling(F.col("counts.count")).alias("totals"))


def clean_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals and daily increases of cases and deaths per country and day, after mending.

    Countries that the place lookup doesn't name are left out. A total that was
    revised downwards is replaced by the closest totals that never fall, so no
    increase is negative. A country without deaths series has NULL deaths.
    """
    lookup = readers.read_place_lookup(spark, data_dir).where(F.col("Province_State").isNull())
    names = lookup.groupBy(name_key("Country_Region").alias("key")).agg(F.min("Country_Region").alias("Country"))
    cases, deaths = (readers.read_series(spark, data_dir, t) for t in ("confirmed_series", "death_series"))
    days = sorted({day for s in (cases, deaths) for _, day in day_columns(s.columns)})
    confirmed = mended_totals(cases, names, days).withColumnRenamed("totals", "Confirmed")
    died = mended_totals(deaths, names, days).withColumnRenamed("totals", "Deaths")
    both = confirmed.join(died, "Country", "full")
    calendar = F.array(*map(F.lit, days))

    def at(totals: str, day):
        return F.get(F.col(totals), day)

    day = F.col("day")
    per_day = both.select("*", F.posexplode(calendar).alias("day", "Date"))
    return per_day.select(
        "Country",
        "Date",
        *[at(c, day).alias(c) for c in ("Confirmed", "Deaths")],
        *[
            (at(c, day) - F.coalesce(at(c, day - 1), F.lit(0))).alias(new)
            for c, new in (("Confirmed", "new_confirmed"), ("Deaths", "new_deaths"))
        ],
    )
