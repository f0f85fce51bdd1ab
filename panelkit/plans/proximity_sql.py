"""Reference SQL (DuckDB dialect) for the proximity-graph jobs.

The oracle states the distance join as the brute-force cross product with the
exact filter; that is fine for a test oracle over small tables, and it is the
definition the Spark cell join must reproduce.
"""

from panelkit.plans.cases_sql import _LATEST_CTE
from panelkit.plans.panel_sql import MASTER_CTE


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    clamped = f"least(greatest({a}, 0.0), 1.0)"
    return f"CAST(floor(2 * 6371 * atan2(sqrt({clamped}), sqrt(1 - {clamped}))) AS INTEGER)"


EDGES_CTE = f"""{MASTER_CTE}, {_LATEST_CTE},
pairs AS (
  SELECT a.Country AS Country1, b.Country AS Country2, {_km("a.Lat", "a.Long", "b.Lat", "b.Long")} AS Distance
  FROM latest a JOIN latest b ON a.Country <> b.Country
  WHERE a.Lat IS NOT NULL AND a.Long IS NOT NULL AND b.Lat IS NOT NULL AND b.Long IS NOT NULL
),
edges AS (SELECT * FROM pairs WHERE Distance >= 1 AND Distance < 700)"""

COUNTRY_EDGES = f"WITH {EDGES_CTE}\nSELECT Country1, Country2, Distance FROM edges"

NEARBY_COUNTRIES = f"""WITH {EDGES_CTE}
SELECT Country2 AS Country, Distance FROM edges WHERE Country1 = 'New Valdoria'"""

COUNTRY_EDGE_WEIGHTS = f"""WITH {EDGES_CTE}
SELECT Country1 AS src, Country2 AS dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY Country1) AS weight FROM edges"""

PROXIMITY_DEGREES = f"""WITH {EDGES_CTE},
stats AS (
  SELECT Country1 AS Country, count(*) AS degree, min(Distance) AS nearest,
         arg_min(Country2, (Distance, Country2)) AS nearest_country
  FROM edges GROUP BY Country1
)
SELECT l.Country, coalesce(s.degree, 0) AS degree, s.nearest, s.nearest_country
FROM latest l LEFT JOIN stats s ON l.Country = s.Country"""

EDGE_ATTRIBUTES = f"""WITH {EDGES_CTE}
SELECT e.Country1, e.Country2, e.Distance, a.Confirmed AS Confirmed1, a.Population AS Population1,
       b.Confirmed AS Confirmed2, b.Population AS Population2
FROM edges e LEFT JOIN latest a ON e.Country1 = a.Country LEFT JOIN latest b ON e.Country2 = b.Country"""

_TWO_HOP_CTE = f"""{EDGES_CTE},
one AS (SELECT DISTINCT Country1 AS Country, Country2 AS other FROM edges),
two AS (
  SELECT DISTINCT o.Country, e.Country2 AS other FROM one o JOIN edges e ON o.other = e.Country1
  WHERE e.Country2 <> o.Country
),
reach AS (
  SELECT Country, other, min(hops) AS hops FROM (
    SELECT Country, other, 1 AS hops FROM one UNION ALL SELECT Country, other, 2 AS hops FROM two
  ) GROUP BY Country, other
)"""

TWO_HOP_REACH = f"""WITH {_TWO_HOP_CTE}
SELECT Country, count(*) FILTER (WHERE hops = 1) AS within1, count(*) AS within2 FROM reach GROUP BY Country"""

_NEAR_CTE = f"""{_TWO_HOP_CTE},
vertices AS (SELECT Country1 AS Country FROM edges UNION SELECT Country2 FROM edges),
near AS (
  SELECT Country, 0 AS hops FROM vertices WHERE Country = 'New Valdoria'
  UNION ALL
  SELECT Country, CAST(hops AS INTEGER) FROM reach WHERE other = 'New Valdoria'
)"""

K_HOP_NEIGHBORS = f"WITH {_NEAR_CTE}\nSELECT Country, hops FROM near"

NEIGHBORHOOD_EXPOSURE = f"""WITH {_NEAR_CTE}
SELECT n.Country, n.hops,
       CASE WHEN l.Population > 0 THEN CAST(l.Confirmed AS DOUBLE) * 1000 / l.Population END AS NumInfectionsPer1000
FROM near n LEFT JOIN latest l ON n.Country = l.Country"""

EXPOSURE_ALL_COUNTRIES = f"""WITH {_TWO_HOP_CTE},
level AS (
  SELECT Country, CASE WHEN Population > 0 THEN CAST(Confirmed AS DOUBLE) * 1000 / Population END AS v
  FROM latest
)
SELECT r.Country, count(*) AS n_neighbours, avg(l.v) AS mean_per_1000, max(l.v) AS max_per_1000
FROM reach r LEFT JOIN level l ON r.other = l.Country GROUP BY r.Country"""


def place_distance_pairs(max_km: float = 25) -> str:
    return f"""SELECT a.UID AS UID1, b.UID AS UID2, {_km("a.Lat", "a.Long_", "b.Lat", "b.Long_")} AS Distance
FROM place_lookup a JOIN place_lookup b ON a.UID <> b.UID
WHERE a.Lat IS NOT NULL AND a.Long_ IS NOT NULL AND b.Lat IS NOT NULL AND b.Long_ IS NOT NULL
  AND {_km("a.Lat", "a.Long_", "b.Lat", "b.Long_")} >= 1
  AND {_km("a.Lat", "a.Long_", "b.Lat", "b.Long_")} < {max_km}"""


PLACE_DISTANCE_PAIRS = place_distance_pairs()
