"""Daily report files: one CSV per day, whose headers, column order and date text change over time.

A folder holds one sub-folder ``report_day=YYYY-MM-DD`` for each day. Columns are
found by the names in each file's header. Every line is checked against the record
type below; lines that don't fit are kept apart with the reason and their text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.counts import is_unreadable, parse_count
from panelkit.functions.dates import column_from_header, parse_us_date
from panelkit.sources.readers import CSV, CSV_NULL

NAMES = ["Province_State", "Country_Region"]
COUNTS = ["Confirmed", "Deaths", "Recovered"]
#: How a file writes the day of a line, by the header of that column.
DAY_FORMATS = {"Last Update": "M/d/yy", "Last_Update": "yyyy-MM-dd"}
RECORD = [*NAMES, "Last_Update", *COUNTS]

_TEXT = "_record"


def _header_fields(line: str) -> list[str]:
    return line.lstrip("\ufeff").replace('"', "").strip().split(",")


def _is_header(line: Column) -> Column:
    """True for a line that names every field of the record type."""
    fields = F.split(F.regexp_replace(F.regexp_replace(line, "[\ufeff\"\r]", ""), "[/ ]", "_"), ",")
    return F.size(F.array_except(F.array(*map(F.lit, RECORD)), fields)) == 0


def days_by_header(spark: SparkSession, folder: str) -> dict[str, list[dt.date]]:
    """The days of ``folder`` by the header line of their files; a day without one header is an error."""
    lines = spark.read.text(folder)
    found = lines.groupBy("report_day").agg(F.collect_set(F.when(_is_header("value"), F.col("value"))).alias("headers"))
    days: dict[str, list[dt.date]] = {}
    for row in found.collect():
        if len(row.headers) != 1:
            raise ValueError(f"{folder}: the files of {row.report_day} have {len(row.headers)} known headers, not one")
        days.setdefault(row.headers[0], []).append(row.report_day)
    return days


def _read_layout(spark: SparkSession, folder: str, header: str, days: list[dt.date]) -> DataFrame:
    written = _header_fields(header)
    day_format = next(DAY_FORMATS[name] for name in written if name in DAY_FORMATS)
    columns = [column_from_header(name) for name in written]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*columns, _TEXT]])
    # All fields are parsed whatever a query selects, so the same lines are unfit in every query.
    reader = spark.read.options(
        **CSV, columnPruning=False, multiLine=True, nullValue=CSV_NULL, columnNameOfCorruptRecord=_TEXT
    )
    lines = reader.schema(schema).csv(folder).where(F.col("report_day").isin(days))
    day = parse_us_date("Last_Update", (day_format,))
    bad_count = [F.coalesce(is_unreadable(c) & (F.trim(c) != ""), F.lit(False)) for c in COUNTS]
    reason = (
        F.when(F.col(_TEXT).isNotNull(), "fields")
        .when(day.isNull(), "date")
        .when(bad_count[0] | bad_count[1] | bad_count[2], "count")
    )
    as_written = F.to_csv(F.struct(*columns), {k: str(v).lower() for k, v in CSV.items() if k != "header"})
    return lines.select(
        "report_day",
        *NAMES,
        day.alias("Last_Update"),
        *[parse_count(c).alias(c) for c in COUNTS],
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce(_TEXT, as_written)).alias("line"),
    )


def read_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the daily files but their headers.

    ``reason`` is NULL for lines that fit. Otherwise it is ``fields`` (not as many
    as the header has), ``date`` (not a real day in the file's format) or ``count``
    (neither empty nor a number), and ``line`` has the text of the line. A line
    break within quotes doesn't end a line, so each file is read by one task.
    """
    layouts = [_read_layout(spark, folder, header, days) for header, days in days_by_header(spark, folder).items()]
    lines = layouts[0]
    for more in layouts[1:]:
        lines = lines.unionByName(more)
    return lines
