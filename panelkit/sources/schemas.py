"""Declared schemas of the raw inputs.

The wide series carry one string column per day; their id columns are declared
here and the day columns follow a naming rule (see ``panelkit.functions.dates``).
"""

from __future__ import annotations

from pyspark.sql import types as T

PLACE_LOOKUP = T.StructType(
    [
        T.StructField("UID", T.LongType(), False),
        T.StructField("iso2", T.StringType(), False),
        T.StructField("iso3", T.StringType(), False),
        T.StructField("code3", T.IntegerType(), False),
        T.StructField("FIPS", T.LongType(), True),
        T.StructField("Admin2", T.StringType(), True),
        T.StructField("Province_State", T.StringType(), True),
        T.StructField("Country_Region", T.StringType(), False),
        T.StructField("Lat", T.DoubleType(), True),
        T.StructField("Long_", T.DoubleType(), True),
        T.StructField("Combined_Key", T.StringType(), False),
        T.StructField("Population", T.LongType(), True),
    ]
)

# The six daily movement measures of the mobility report, by place category.
MOBILITY_PLACES = [
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
]
MOBILITY_MEASURES = [f"{p}_percent_change_from_baseline" for p in MOBILITY_PLACES]

MOBILITY_REPORT = T.StructType(
    [
        T.StructField("country_region_code", T.StringType(), False),
        T.StructField("country_region", T.StringType(), False),
        T.StructField("sub_region_1", T.StringType(), True),
        T.StructField("sub_region_2", T.StringType(), True),
        T.StructField("metro_area", T.StringType(), True),
        T.StructField("iso_3166_2_code", T.StringType(), True),
        T.StructField("census_fips_code", T.StringType(), True),
        T.StructField("place_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
    ]
    + [T.StructField(m, T.IntegerType(), True) for m in MOBILITY_MEASURES]
)

# Id columns of the wide series; every other column must be a string day column.
LOCAL_SERIES_IDS = T.StructType(
    [
        T.StructField("Province_State", T.StringType(), True),
        T.StructField("Country_Region", T.StringType(), False),
        T.StructField("Lat", T.DoubleType(), True),
        T.StructField("Long", T.DoubleType(), True),
    ]
)
WHO_SERIES_IDS = T.StructType(
    [
        T.StructField("Province_states", T.StringType(), True),
        T.StructField("Country_Region", T.StringType(), False),
        T.StructField("WHO_region", T.StringType(), True),
    ]
)

PLACE_SERIES_IDS = T.StructType(
    [
        T.StructField("UID", T.LongType(), False),
        T.StructField("Combined_Key", T.StringType(), False),
    ]
)

LOCAL_SERIES = ("confirmed_series", "death_series", "recovered_series")
WHO_SERIES = "who_series"
PLACE_SERIES = "place_confirmed_series"
ALL_SERIES = LOCAL_SERIES + (WHO_SERIES,)

# Which panel counter each local series feeds.
SERIES_MEASURE = {
    "confirmed_series": "Confirmed",
    "death_series": "Deaths",
    "recovered_series": "Recovered",
}


def series_ids(table: str) -> T.StructType:
    return {WHO_SERIES: WHO_SERIES_IDS, PLACE_SERIES: PLACE_SERIES_IDS}.get(table, LOCAL_SERIES_IDS)


def province_column(table: str) -> str:
    return "Province_states" if table == WHO_SERIES else "Province_State"
