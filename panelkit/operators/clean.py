"""Column harmonisation, casting, schema conformance and NULL handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.counts import parse_count


def harmonize_columns(
    df: DataFrame,
    rename: dict[str, str] | None = None,
    drop: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rename, drop and then select columns so that sources share key names."""
    out = df.withColumnsRenamed(rename) if rename else df
    if drop:
        out = out.drop(*drop)
    if keep:
        out = out.select(*keep)
    return out


def cast_columns(df: DataFrame, types: dict[str, T.DataType | str]) -> DataFrame:
    """Cast columns in place; values that do not convert become NULL.

    Integer targets read through double, so ``12.0`` and ``1.2E7`` survive.
    """
    integral = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
    integral_names = {"bigint", "long", "int", "integer", "smallint", "short", "tinyint", "byte"}
    exprs: dict[str, Column] = {}
    for name, target in types.items():
        is_integral = (
            target.strip().lower() in integral_names if isinstance(target, str) else isinstance(target, integral)
        )
        if is_integral and isinstance(df.schema[name].dataType, T.StringType):
            exprs[name] = parse_count(name).try_cast(target)
        else:
            exprs[name] = F.col(name).try_cast(target)
    return df.withColumns(exprs)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Require the fields of ``schema``, cast them to their types, keep extra columns."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    out = cast_columns(df, {f.name: f.dataType for f in schema.fields})
    declared = [f.name for f in schema.fields]
    return out.select(*declared, *[c for c in out.columns if c not in set(declared)])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def drop_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def fill_nulls(df: DataFrame, cols: list[str], value: float | int = 0) -> DataFrame:
    return df.fillna(value, subset=cols)
