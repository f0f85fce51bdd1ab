"""Wide-to-long reshaping of day-per-column series.

Melting is a narrow operation (one generator per input row, no shuffle); the
day of each column is known from its name on the driver and enters the plan as
a literal, so no per-row date parsing happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.counts import is_unreadable, parse_count
from panelkit.functions.dates import day_columns


def melt(
    df: DataFrame,
    id_vars: list[str],
    value_vars: list[str],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and value column, NULL cells kept."""
    return df.unpivot(id_vars, value_vars, var_name, value_name)


def series_cells(
    df: DataFrame,
    source: str,
    province_col: str,
    country_col: str = "Country_Region",
    keep_ids: tuple[str, ...] = (),
) -> DataFrame:
    """Every day cell of a wide series as a row, exactly as stored.

    Columns: source, Province, Country, the ``keep_ids``, column_name, Date, cell.
    One output row per input row and day column; repeated rows stay repeated.
    The day cells become one array that ``posexplode`` turns into rows: a
    single generator expression per table (an ``unpivot`` over hundreds of
    columns compiles one projection per column). Each cell's name and day
    come from literal arrays indexed by its position, so nothing is parsed
    per row.
    """
    days = day_columns(df.columns)
    if not days:
        raise ValueError(f"{source}: no day columns")
    # One SQL literal per array keeps plan building to a single call each.
    names = "array(" + ", ".join(f"'{name}'" for name, _ in days) + ")"
    dates = "array(" + ", ".join(f"DATE'{day.isoformat()}'" for _, day in days) + ")"
    exploded = df.select(
        F.col(province_col).alias("Province"),
        F.col(country_col).alias("Country"),
        *[F.col(c) for c in keep_ids],
        F.posexplode(F.array(*[F.col(name) for name, _ in days])).alias("_pos", "cell"),
    )
    return exploded.select(
        F.lit(source).alias("source"),
        "Province",
        "Country",
        *keep_ids,
        F.expr(f"element_at({names}, _pos + 1)").alias("column_name"),
        F.expr(f"element_at({dates}, _pos + 1)").alias("Date"),
        "cell",
    )


def counted_cells(
    df: DataFrame,
    source: str,
    province_col: str,
    country_col: str = "Country_Region",
    keep_ids: tuple[str, ...] = (),
) -> DataFrame:
    """The cells that read as numbers, with their parsed bigint ``value``.

    NULL and unreadable cells are dropped here, before any aggregation, so they
    can never reach a count.
    """
    cells = series_cells(df, source, province_col, country_col, keep_ids)
    return (
        cells.select(
            "source", "Province", "Country", *keep_ids, "Date",
            parse_count("cell").alias("value"),
        )
        .where(F.col("value").isNotNull())
    )


def unreadable_cells(
    df: DataFrame, source: str, province_col: str, country_col: str = "Country_Region"
) -> DataFrame:
    """Non-NULL day cells that do not read as numbers, with their column name."""
    cells = series_cells(df, source, province_col, country_col)
    return cells.where(is_unreadable("cell")).select(
        "source", "Province", "Country", "column_name", "cell"
    )


def melt_series(
    df: DataFrame,
    source: str,
    province_col: str,
    country_col: str = "Country_Region",
) -> DataFrame:
    """Counted cells summed per source, Province, Country and Date.

    The partial aggregation runs before the shuffle, so repeated rows and
    province rows of one place-day combine map-side.
    """
    return (
        counted_cells(df, source, province_col, country_col)
        .groupBy("source", "Province", "Country", "Date")
        .agg(F.sum("value").alias("value"))
    )
