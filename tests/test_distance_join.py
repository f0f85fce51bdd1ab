"""The cell-based distance join equals the brute-force pair scan, poles and antimeridian included."""

from __future__ import annotations

import math
import random

from panelkit.functions.geo import EARTH_RADIUS_KM
from panelkit.operators.joins import distance_join


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlon = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return math.floor(2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(1 - h)))


def _brute(points, max_km, min_km=1):
    out = set()
    for i, a in points:
        for j, b in points:
            if i != j and a[0] is not None and b[0] is not None:
                d = _km(a, b)
                if min_km <= d < max_km:
                    out.add((i, j, d))
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for i in range(300):
        if i % 10 == 0:
            lat, lon = rnd.choice([89.9, -89.9]), rnd.uniform(-180, 180)
        elif i % 10 == 1:
            lat, lon = rnd.uniform(-5, 5), rnd.choice([179.9, -179.9])
        else:
            lat, lon = rnd.uniform(40, 50), rnd.uniform(0, 12)
        pts.append((i, (round(lat, 3), round(lon, 3))))
    # Repeated coordinates and missing ones.
    pts += [(300, (0.0, 0.0)), (301, (0.0, 0.0)), (302, (0.0, 0.1)), (303, (None, None))]
    df = spark.createDataFrame([(i, p[0], p[1]) for i, p in pts], "id long, lat double, lon double")
    got = {tuple(r) for r in distance_join(df, "id", "lat", "lon", 300).collect()}
    assert got == _brute(pts, 300)


def test_equator_examples(spark):
    df = spark.createDataFrame(
        [(0, 0.0, 0.0), (1, 0.0, 0.005), (2, 0.0, 1.0), (3, 0.0, 6.29), (4, 0.0, 6.3)], "id long, lat double, lon double"
    )
    got = {(r.id2, r.Distance) for r in distance_join(df, "id", "lat", "lon", 700).collect() if r.id1 == 0}
    assert got == {(2, 111), (3, 699)}


def test_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame([(0, 1.0, 1.0), (1, 1.0, 1.1)], "id long, lat double, lon double")
    plan = distance_join(df, "id", "lat", "lon", 700)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
