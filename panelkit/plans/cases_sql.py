"""Reference SQL (DuckDB dialect) for the case-panel jobs, built on the panel CTEs."""

from panelkit.plans.panel_sql import MASTER_CTE

_LATEST_CTE = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Country ORDER BY Date DESC, CC ASC NULLS LAST) AS rn
    FROM master) WHERE rn = 1
)"""

_RATES = """CASE WHEN Confirmed = 0 THEN 0.0 ELSE CAST(Deaths AS DOUBLE) / Confirmed END"""
_RRATES = """CASE WHEN Confirmed = 0 THEN 0.0 ELSE CAST(Recovered AS DOUBLE) / Confirmed END"""
_PER_1000 = """CASE WHEN Population > 0 THEN CAST(Confirmed AS DOUBLE) * 1000 / Population END"""


def _first_day(measure: str, since: str) -> str:
    return f"""WITH {MASTER_CTE},
daily AS (SELECT Country, Date, CAST(sum({measure}) AS BIGINT) AS {measure} FROM master GROUP BY Country, Date),
firsts AS (
  SELECT Country, min(Date) AS Date, arg_min({measure}, Date) AS {measure}
  FROM daily WHERE {measure} > 0 GROUP BY Country
)
SELECT Country, Date, {measure}, CAST(Date - (SELECT min(Date) FROM firsts) AS INTEGER) AS {since}
FROM firsts"""


FIRST_DEATH_ORDER = _first_day("Deaths", "DSFD")
FIRST_CASE_ORDER = _first_day("Confirmed", "DSFC")

FIRST_DEATH_TIMELINE = f"""WITH firsts AS ({FIRST_DEATH_ORDER}),
per_day AS (SELECT Date, count(*) AS new_countries FROM firsts GROUP BY Date)
SELECT Date, new_countries,
       CAST(sum(new_countries) OVER (ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS total_countries
FROM per_day"""

COUNTRY_RATES = f"""WITH {MASTER_CTE}
SELECT Country, Date, CC, Confirmed, Recovered, Deaths, {_RRATES} AS RecoveryRate, {_RATES} AS DeathRate
FROM master"""

LATEST_COUNTRY_SNAPSHOT = f"""WITH {MASTER_CTE}, {_LATEST_CTE}
SELECT CC, Date, Country, Confirmed, Deaths, Recovered, Population, Lat, Long, WHOCases FROM latest"""


def _rate_ranking(rate_expr: str, rate: str, count: str, min_confirmed: int = 10000, k: int = 20) -> str:
    return f"""WITH {MASTER_CTE}, {_LATEST_CTE},
ranked AS (
  SELECT Country, Confirmed, {count}, {rate_expr} AS {rate} FROM latest WHERE Confirmed > {min_confirmed}
)
SELECT CAST(row_number() OVER (ORDER BY {rate} DESC NULLS LAST, Country) AS INTEGER) AS rank,
       Country, Confirmed, {count}, {rate}
FROM ranked ORDER BY {rate} DESC NULLS LAST, Country LIMIT {k}"""


DEATH_RATE_RANKING = _rate_ranking(_RATES, "DeathRate", "Deaths")
RECOVERY_RATE_RANKING = _rate_ranking(_RRATES, "RecoveryRate", "Recovered")

GLOBAL_RATES = f"""WITH {MASTER_CTE},
world AS (
  SELECT Date, CAST(sum(Confirmed) AS BIGINT) AS Confirmed, CAST(sum(Recovered) AS BIGINT) AS Recovered,
         CAST(sum(Deaths) AS BIGINT) AS Deaths
  FROM master GROUP BY Date
)
SELECT Date, Confirmed, Recovered, Deaths, {_RATES} AS DeathRate, {_RRATES} AS RecoveryRate FROM world"""

PER_CAPITA_DAILY = f"""WITH {MASTER_CTE}
SELECT Country, Date, CC, Confirmed, Population, {_PER_1000} AS NumInfectionsPer1000 FROM master"""

PER_CAPITA_RANKING = f"""WITH {MASTER_CTE}, {_LATEST_CTE},
scored AS (
  SELECT Country, Confirmed, Population, {_PER_1000} AS NumInfectionsPer1000 FROM latest
)
SELECT CAST(row_number() OVER (ORDER BY NumInfectionsPer1000 DESC, Country) AS INTEGER) AS rank,
       Country, Confirmed, Population, NumInfectionsPer1000
FROM scored WHERE NumInfectionsPer1000 IS NOT NULL
ORDER BY NumInfectionsPer1000 DESC, Country LIMIT 20"""

_COUNTER_UNION = "\n  UNION ALL\n".join(
    f"""  SELECT Country, CC, Date, '{c}' AS counter,
         lag({c}) OVER (PARTITION BY Country, CC ORDER BY Date) AS previous, {c} AS value FROM master"""
    for c in ["Confirmed", "Deaths", "Recovered", "WHOCases"]
)

NEGATIVE_CORRECTIONS = f"""WITH {MASTER_CTE},
steps AS (
{_COUNTER_UNION}
)
SELECT Country, CC, Date, counter, previous, value, value - previous AS change
FROM steps WHERE value < previous"""
