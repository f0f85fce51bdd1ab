"""Readers and writers of the raw inputs and of CSV exchange files.

Parquet inputs are read with declared schemas, so a renamed or retyped source
column fails at read time rather than deep inside a job. The wide series are
checked against their declared id columns and the day-column naming rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.functions.dates import column_from_header, day_column_date
from panelkit.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check_fields(found: T.StructType, declared: T.StructType, table: str) -> None:
    by_name = {f.name: f for f in found.fields}
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            raise ValueError(f"{table}: missing column {field.name}")
        if got.dataType != field.dataType:
            raise ValueError(
                f"{table}: column {field.name} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PLACE_LOOKUP).parquet(table_path(data_dir, "place_lookup"))


def read_mobility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MOBILITY_REPORT).parquet(
        table_path(data_dir, "mobility_report")
    )


def series_schema(spark: SparkSession, path: str, table: str) -> T.StructType:
    """Declared schema of a wide series: its id columns plus its string day columns.

    Only the file footer is read. Columns that are neither declared ids nor day
    columns are rejected, so a misnamed day column cannot pass as an id.
    """
    found = spark.read.parquet(path).schema
    ids = schemas.series_ids(table)
    _check_fields(found, ids, table)
    id_names = set(ids.names)
    fields = list(ids.fields)
    for f in found.fields:
        if f.name in id_names:
            continue
        if day_column_date(f.name) is None:
            raise ValueError(f"{table}: column {f.name} is neither an id nor a day column")
        fields.append(T.StructField(f.name, T.StringType(), True))
    return T.StructType(fields)


def read_series(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one wide series with its declared schema."""
    path = table_path(data_dir, table)
    return spark.read.schema(series_schema(spark, path, table)).parquet(path)


def read_all_series(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_series(spark, data_dir, t) for t in schemas.ALL_SERIES}


#: Quotes are doubled, outer spaces kept, and an empty string is quoted while NULL is not.
CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Reading replaces a missing value by this before it becomes NULL; a quoted empty string stays.
CSV_NULL = "\0"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV file or folder, dropping rows with too many or too few fields.

    Without a schema every column is a string. All columns are parsed, however
    few a query selects, so the same rows are dropped in every query. Values may
    hold line breaks, so each file is read by one task; large tables should
    come as many files.
    """
    reader = spark.read.options(
        **CSV, mode="DROPMALFORMED", columnPruning=False, multiLine=True, nullValue=CSV_NULL
    )
    return (reader if schema is None else reader.schema(schema)).csv(path)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a header CSV folder at a new path.

    Writes in parallel by default; ``single_file`` funnels the rows through one
    task and is meant only for small exports.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV).csv(path)


def read_source_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.csv`` with the headers of the published files.

    ``Province/State`` becomes Province_State and the day ``1/22/20`` becomes
    d_1_22_20; ids have their declared types and days stay text.
    """
    path = f"{folder.rstrip('/')}/{table}.csv"
    declared = schemas.PLACE_LOOKUP if table == "place_lookup" else schemas.series_ids(table)
    types = {f.name: f.dataType for f in declared.fields}
    header = csv_scan(spark, path).columns
    names = [column_from_header(name) for name in header]
    missing = types.keys() - set(names)
    if missing:
        raise ValueError(f"{path}: missing column {', '.join(sorted(missing))}")
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
    return csv_scan(spark, path, schema)
