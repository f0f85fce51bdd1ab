"""Reference SQL (DuckDB dialect) for the mobility jobs."""

from panelkit.plans.panel_sql import MASTER_CTE
from panelkit.sources.schemas import MOBILITY_MEASURES

INDEX = " + ".join(f"CAST({m} AS DOUBLE)" for m in MOBILITY_MEASURES)

COUNTRY_DAY_MOBILITY = f"""SELECT country_region_code AS CC, date AS Date, avg({INDEX}) AS mobility
FROM mobility_report GROUP BY country_region_code, date"""

_COUNTERS = ["Confirmed", "Deaths", "Recovered", "WHOCases"]
_W = "PARTITION BY CC, Country ORDER BY Date"

FEATURES_CTE = f"""{MASTER_CTE},
mob AS ({COUNTRY_DAY_MOBILITY}),
joined AS (
  SELECT m.*, coalesce(b.mobility, 0.0) AS mobility
  FROM master m LEFT JOIN mob b ON m.CC = b.CC AND m.Date = b.Date
),
changed AS (
  SELECT *, {", ".join(f"{c} - lag({c}) OVER ({_W}) AS {c}_change" for c in _COUNTERS)} FROM joined
),
rolled AS (
  SELECT CC, Country, Date, mobility,
         avg(mobility) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mobility_week,
         avg(mobility) OVER ({_W} ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS mobility_month,
         {", ".join(
             f"{c}, {c}_change, "
             f"CAST(sum({c}_change) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS {c}_week, "
             f"CAST(sum({c}_change) OVER ({_W} ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS BIGINT) AS {c}_month"
             for c in _COUNTERS)}
  FROM changed
),
features AS (
  SELECT CC, Country, Date, mobility, mobility_week, mobility_month,
         {", ".join(f"coalesce({c}{s}, 0) AS {c}{s}" for c in _COUNTERS for s in ["", "_change", "_week", "_month"])}
  FROM rolled
)"""

MOBILITY_FEATURES = f"WITH {FEATURES_CTE}\nSELECT * FROM features"

MOBILITY_RANKING = f"""WITH {FEATURES_CTE},
summary AS (
  SELECT Country, max(Confirmed) AS Confirmed, max(Deaths) AS Deaths, max(Recovered) AS Recovered,
         max(WHOCases) AS WHOCases, avg(mobility) AS mobility
  FROM features GROUP BY Country
)
SELECT * FROM summary WHERE Confirmed > 5000"""

COUNTRY_CHANGE_SERIES = f"""WITH {FEATURES_CTE}
SELECT Date, CC, Confirmed_change, Deaths_change, Recovered_change
FROM features WHERE Country = 'New Valdoria' AND Confirmed_change >= 0"""

WORLD_DAILY_NEW = f"""WITH {FEATURES_CTE}
SELECT Date, count(*) AS countries,
       {", ".join(f"CAST(sum({c}_change) AS BIGINT) AS {c}_change" for c in _COUNTERS)}
FROM features GROUP BY Date"""

PEAK_WEEK = f"""WITH {FEATURES_CTE},
ranked AS (
  SELECT CC, Country, Date, Confirmed_week,
         row_number() OVER (PARTITION BY CC, Country ORDER BY Confirmed_week DESC, Date ASC) AS rn
  FROM features
)
SELECT CC, Country, Date, Confirmed_week FROM ranked WHERE rn = 1"""

SUBREGION_MOBILITY_ROLLING = f"""WITH distinct_rows AS (SELECT DISTINCT * FROM mobility_report),
daily AS (SELECT place_id, date, avg({INDEX}) AS index FROM distinct_rows GROUP BY place_id, date)
SELECT place_id, date, index,
       avg(index) OVER (PARTITION BY place_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS index_week,
       avg(index) OVER (PARTITION BY place_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS index_month
FROM daily"""

MOBILITY_COVERAGE = f"""WITH distinct_counts AS (
  SELECT country_region_code AS CC, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM mobility_report) GROUP BY country_region_code
)
SELECT m.country_region_code AS CC, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(DISTINCT place_id) AS places, count(DISTINCT date) AS days,
       count(*) FILTER (WHERE ({INDEX}) IS NULL) AS null_index_rows,
       min(date) AS first_day, max(date) AS last_day
FROM mobility_report m JOIN distinct_counts d ON m.country_region_code = d.CC
GROUP BY m.country_region_code"""

DISTINCT_REPORT_ROWS = "SELECT DISTINCT * FROM mobility_report"

LATEST_PER_PLACE = f"""WITH tops AS (
  SELECT place_id, max(date) AS latest_date, count(*) AS rows_seen FROM mobility_report GROUP BY place_id
)
SELECT t.place_id, t.latest_date, avg({INDEX}) AS index, t.rows_seen
FROM tops t JOIN mobility_report m ON m.place_id = t.place_id AND m.date = t.latest_date
GROUP BY t.place_id, t.latest_date, t.rows_seen"""

WEEKLY_PANEL = f"""WITH {FEATURES_CTE}
SELECT CC, Country, CAST(date_trunc('week', Date) AS DATE) AS Week, count(*) AS days,
       CAST(sum(Confirmed_change) AS BIGINT) AS new_confirmed, CAST(sum(Deaths_change) AS BIGINT) AS new_deaths,
       CAST(sum(Recovered_change) AS BIGINT) AS new_recovered,
       arg_max(Confirmed, Date) AS Confirmed, arg_max(Deaths, Date) AS Deaths, avg(mobility) AS mobility
FROM features GROUP BY CC, Country, CAST(date_trunc('week', Date) AS DATE)"""

MOBILITY_CASE_LAG_CORRELATION = f"""WITH {FEATURES_CTE},
lags AS (SELECT * FROM range(0, 22) t(lag)),
pairs AS (
  SELECT a.Country, a.CC, l.lag, a.mobility AS x, CAST(b.Confirmed_change AS DOUBLE) AS y
  FROM features a CROSS JOIN lags l
  JOIN features b ON a.Country = b.Country AND a.CC IS NOT DISTINCT FROM b.CC
   AND b.Date = a.Date + CAST(l.lag AS INTEGER)
),
stats AS (
  SELECT Country, CC, lag, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pairs GROUP BY Country, CC, lag
)
SELECT Country, CC, CAST(lag AS INTEGER) AS lag, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS corr
FROM stats"""

WEEKLY_GROWTH = f"""WITH {FEATURES_CTE},
lagged AS (
  SELECT CC, Country, Date, Confirmed_week,
         lag(Confirmed_week, 7) OVER (PARTITION BY CC, Country ORDER BY Date) AS previous_week
  FROM features
),
grown AS (
  SELECT *, CASE WHEN previous_week > 0 THEN CAST(Confirmed_week AS DOUBLE) / previous_week END AS growth_factor
  FROM lagged
)
SELECT *, CASE WHEN growth_factor > 1 THEN 7 * ln(2) / ln(growth_factor) END AS doubling_days FROM grown"""
