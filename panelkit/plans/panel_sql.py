"""Reference SQL (DuckDB dialect) for the panel jobs, over the raw tables as views.

Tests run these next to the Spark jobs and compare the results. The shared
common table expressions melt the series (``cells``), build the country
dimension (``dim``) and the panel (``master``).
"""

_SERIES_UNION = "\n  UNION ALL\n".join(
    f"""  SELECT '{table}' AS source, {province} AS Province, Country_Region AS Country, column_name, cell
  FROM (FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^d_'))))"""
    for table, province in [
        ("confirmed_series", "Province_State"),
        ("death_series", "Province_State"),
        ("recovered_series", "Province_State"),
        ("who_series", "Province_states"),
    ]
)

CELLS_CTE = f"""
raw_cells AS (
{_SERIES_UNION}
),
cells AS (
  SELECT source, Province, Country, column_name,
         make_date(2000 + CAST(split_part(column_name, '_', 4) AS INTEGER),
                   CAST(split_part(column_name, '_', 2) AS INTEGER),
                   CAST(split_part(column_name, '_', 3) AS INTEGER)) AS Date,
         cell,
         CASE WHEN regexp_full_match(cell, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*')
              THEN CAST(trunc(CAST(trim(cell) AS DOUBLE)) AS BIGINT) END AS value
  FROM raw_cells
)"""

DIM_CTE = """
dim AS (
  SELECT iso2 AS CC, Country_Region AS Country, CAST(sum(Population) AS BIGINT) AS Population,
         avg(Lat) AS Lat, avg(Long_) AS Long
  FROM place_lookup WHERE Province_State IS NULL
  GROUP BY iso2, Country_Region
)"""

MASTER_CTE = f"""{CELLS_CTE},
{DIM_CTE},
local_counts AS (
  SELECT Country, Date,
         CAST(sum(CASE WHEN source = 'confirmed_series' THEN value END) AS BIGINT) AS Confirmed,
         CAST(sum(CASE WHEN source = 'death_series' THEN value END) AS BIGINT) AS Deaths,
         CAST(sum(CASE WHEN source = 'recovered_series' THEN value END) AS BIGINT) AS Recovered
  FROM cells WHERE value IS NOT NULL AND source <> 'who_series'
  GROUP BY Country, Date
),
who AS (
  SELECT d.CC, c.Date, CAST(sum(c.value) AS BIGINT) AS WHOCases
  FROM cells c JOIN dim d ON c.Country = d.Country
  WHERE c.source = 'who_series' AND c.value IS NOT NULL
  GROUP BY d.CC, c.Date
),
master AS (
  SELECT d.CC, l.Date, l.Country, l.Confirmed, l.Deaths, l.Recovered, d.Population, d.Lat, d.Long, w.WHOCases
  FROM local_counts l
  LEFT JOIN dim d ON l.Country = d.Country
  LEFT JOIN who w ON d.CC = w.CC AND l.Date = w.Date
)"""

MASTER_TABLE = f"WITH {MASTER_CTE}\nSELECT * FROM master"

COUNTRY_DIMENSION = f"WITH {DIM_CTE}\nSELECT CC, Country, Population, Lat, Long FROM dim"

SERIES_LONG = f"""WITH {CELLS_CTE}
SELECT source, Province, Country, Date, CAST(sum(value) AS BIGINT) AS value
FROM cells WHERE value IS NOT NULL
GROUP BY source, Province, Country, Date"""

SERIES_CELLS = f"WITH {CELLS_CTE}\nSELECT source, Province, Country, Date, cell FROM cells"

UNPARSABLE_CELLS = f"""WITH {CELLS_CTE}
SELECT source, Province, Country, column_name, cell FROM cells
WHERE cell IS NOT NULL AND value IS NULL"""

UNMATCHED_COUNTRIES = """WITH names AS (
  SELECT 'confirmed_series' AS source, Country_Region AS Country FROM confirmed_series
  UNION ALL SELECT 'death_series', Country_Region FROM death_series
  UNION ALL SELECT 'recovered_series', Country_Region FROM recovered_series
  UNION ALL SELECT 'who_series', Country_Region FROM who_series
)
SELECT source, Country, count(*) AS rows FROM names
WHERE Country NOT IN (SELECT Country_Region FROM place_lookup WHERE Province_State IS NULL)
GROUP BY source, Country"""

WHO_LOCAL_GAP = f"""WITH {MASTER_CTE}
SELECT CC, Country, Date, Confirmed, WHOCases, WHOCases - Confirmed AS gap,
       CASE WHEN Confirmed <> 0 THEN CAST(WHOCases AS DOUBLE) / Confirmed END AS ratio
FROM master WHERE CC IS NOT NULL AND Confirmed IS NOT NULL AND WHOCases IS NOT NULL"""

PROVINCE_DAILY_CHANGES = f"""WITH {CELLS_CTE},
long AS (
  SELECT source, Province, Country, Date, CAST(sum(value) AS BIGINT) AS value
  FROM cells WHERE value IS NOT NULL GROUP BY source, Province, Country, Date
)
SELECT source, Province, Country, Date, value,
       value - lag(value) OVER (PARTITION BY source, Province, Country ORDER BY Date) AS change
FROM long"""

POPULATION_CONSISTENCY = """SELECT Country_Region AS Country,
  CAST(sum(CASE WHEN Province_State IS NULL THEN Population END) AS BIGINT) AS country_population,
  CAST(sum(CASE WHEN Province_State IS NOT NULL AND Admin2 IS NULL THEN Population END) AS BIGINT) AS province_population,
  CAST(sum(CASE WHEN Admin2 IS NOT NULL THEN Population END) AS BIGINT) AS county_population
FROM place_lookup
GROUP BY Country_Region
HAVING count(Province_State) > 0"""


def _quality(table: str, days: int) -> str:
    return f"""SELECT '{table}' AS source,
  (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  CAST({days} AS BIGINT) AS day_columns,
  min(Date) AS first_day, max(Date) AS last_day,
  count(*) FILTER (WHERE cell IS NULL) AS null_cells,
  count(*) FILTER (WHERE cell IS NOT NULL AND value IS NULL) AS bad_cells,
  count(value) AS counted_cells
FROM cells WHERE source = '{table}'"""


SERIES_QUALITY_REPORT = f"""WITH {CELLS_CTE}
{_quality("confirmed_series", 420)}
UNION ALL {_quality("death_series", 420)}
UNION ALL {_quality("recovered_series", 420)}
UNION ALL {_quality("who_series", 210)}"""


DOUBLE_REPORTED_COUNTRIES = f"""WITH {CELLS_CTE},
sides AS (
  SELECT source, Country, Date, CAST(sum(value) FILTER (WHERE Province IS NULL) AS BIGINT) AS country_value,
         CAST(sum(value) FILTER (WHERE Province IS NOT NULL) AS BIGINT) AS province_value
  FROM cells WHERE source <> 'who_series' GROUP BY source, Country, Date
)
SELECT *, province_value - country_value AS gap FROM sides
WHERE country_value IS NOT NULL AND province_value IS NOT NULL"""

PROVINCE_PANEL = f"""WITH {CELLS_CTE},
counts AS (
  SELECT Province, Country, Date,
         CAST(sum(value) FILTER (WHERE source = 'confirmed_series') AS BIGINT) AS Confirmed,
         CAST(sum(value) FILTER (WHERE source = 'death_series') AS BIGINT) AS Deaths,
         CAST(sum(value) FILTER (WHERE source = 'recovered_series') AS BIGINT) AS Recovered
  FROM cells WHERE source <> 'who_series' AND value IS NOT NULL GROUP BY Province, Country, Date
),
provinces AS (
  SELECT Province_State AS Province, Country_Region AS Country, min(iso2) AS CC,
         CAST(sum(Population) AS BIGINT) AS Population, avg(Lat) AS Lat, avg(Long_) AS Long
  FROM place_lookup WHERE Province_State IS NOT NULL AND Admin2 IS NULL GROUP BY ALL
)
SELECT CC, Country, Province, Date, Confirmed, Deaths, Recovered, Population, Lat, Long,
       CASE WHEN Population > 0 THEN CAST(Confirmed AS DOUBLE) * 1000 / Population END AS NumInfectionsPer1000,
       CASE WHEN Population > 0 THEN CAST(Deaths AS DOUBLE) * 1000 / Population END AS NumDeathsPer1000
FROM counts JOIN provinces USING (Province, Country)"""
