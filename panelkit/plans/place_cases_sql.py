"""Reference SQL (DuckDB dialect) for the jobs on case counts of single places."""

from panelkit.plans.mobility_sql import INDEX
from panelkit.plans.proximity_sql import PLACE_DISTANCE_PAIRS

_COUNTS_CTE = r"""counts AS (
  SELECT UID, strptime(column_name, 'd_%-m_%-d_%y')::DATE AS Date, CAST(trunc(CAST(trim(cell) AS DOUBLE)) AS BIGINT) AS value
  FROM (FROM place_confirmed_series UNPIVOT (cell FOR column_name IN (COLUMNS('^d_'))))
  WHERE regexp_full_match(cell, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
)"""

PLACE_EXPOSURE = f"""WITH {_COUNTS_CTE},
pairs AS ({PLACE_DISTANCE_PAIRS}),
latest AS (
  SELECT UID, arg_max(value, Date) AS value, any_value(Population) AS people
  FROM counts JOIN place_lookup USING (UID) WHERE Population > 0 GROUP BY UID
),
sums AS (
  SELECT p.UID, count(UID2) AS n_neighbours, count(l.value) AS n_counted,
         CAST(sum(l.value) AS BIGINT) AS Confirmed, CAST(sum(l.people) AS BIGINT) AS Population
  FROM place_lookup p LEFT JOIN pairs ON p.UID = UID1 LEFT JOIN latest l ON l.UID = UID2 GROUP BY p.UID
)
SELECT *, CAST(Confirmed AS DOUBLE) * 1000 / Population AS NumInfectionsPer1000 FROM sums"""

_W = "PARTITION BY UID ORDER BY Date"

PLACE_MOBILITY_FEATURES = f"""WITH {_COUNTS_CTE},
joined AS (
  SELECT UID, c.Date, any_value(Population) AS Population, any_value(value) AS Confirmed, avg({INDEX}) AS index
  FROM counts c JOIN place_lookup USING (UID) LEFT JOIN mobility_report m
    ON m.metro_area IS NULL AND m.date = c.Date AND m.country_region_code = iso2
   AND m.sub_region_1 IS NOT DISTINCT FROM Province_State AND m.sub_region_2 IS NOT DISTINCT FROM Admin2
  GROUP BY UID, c.Date
),
changed AS (
  SELECT *, coalesce(index, 0) AS mobility, coalesce(Confirmed - lag(Confirmed) OVER ({_W}), 0) AS Confirmed_change
  FROM joined
)
SELECT UID, Date, Population, Confirmed, Confirmed_change,
       CAST(sum(Confirmed_change) OVER week AS BIGINT) AS Confirmed_week,
       CAST(sum(Confirmed_change) OVER month AS BIGINT) AS Confirmed_month,
       mobility, avg(mobility) OVER week AS mobility_week, avg(mobility) OVER month AS mobility_month,
       count(index) OVER week AS mobility_days
FROM changed
WINDOW week AS ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), month AS ({_W} ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)"""
