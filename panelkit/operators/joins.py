"""Equi-joins of panels and the spatial range join.

Join strategies are left to Spark: with adaptive execution on, a side that is
measured small at run time becomes a broadcast, anything larger stays a
sort-merge join, and skewed partitions of an inner join are split. No side is
forced into a broadcast whose size grows with the data.
"""

from __future__ import annotations

import math

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.geo import chord_for_km, unit_vector, whole_km


def align_series(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """N-way full outer equi-join on ``keys``; absent measures stay NULL."""
    return reduce(lambda a, b: a.join(b, keys, "full"), dfs)


def lookup_join(fact: DataFrame, dim: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Left join to the de-duplicated projection of a dimension; unmatched rows stay."""
    return fact.join(dim.select(*keys, *cols).distinct(), keys, "left")


def panel_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of two fact tables on their shared keys."""
    return left.join(right, keys, "left")


_NEIGHBOUR_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def distance_join(
    points: DataFrame,
    id_col: str,
    lat_col: str,
    lon_col: str,
    max_km: float,
    min_km: int = 1,
    out: tuple[str, str, str] = ("id1", "id2", "Distance"),
) -> DataFrame:
    """Ordered pairs of different points with ``min_km <= whole km < max_km``.

    Without a cross join: points go onto the unit sphere and into cubes whose
    side is the chord of ``max_km``, so two points in range are in the same or
    a neighbouring cube. One side is copied to its 27 neighbouring cubes and
    equi-joined to the other on the cube; the exact haversine filter follows.
    Candidate pairs stay within a constant factor of the pairs in range.

    Identical coordinates are first collapsed to one location (they are 0 km
    apart, so they never pair with each other); ids are attached after the
    location join, so a crowded point such as (0, 0) never multiplies the join.
    Rows with a NULL coordinate give no pair.
    """
    id1, id2, dist = out
    pts = points.where(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lat_col).alias("_lat"), F.col(lon_col).alias("_lon")
    )
    # Whole kilometres are compared, so a pair may be up to the next whole one apart.
    # A hair wider than the chord, so rounding never splits a pair in range.
    side = chord_for_km(math.ceil(max_km)) * (1 + 1e-9)
    x, y, z = unit_vector("_lat", "_lon")
    locations = (
        pts.select("_lat", "_lon")
        .distinct()
        .select(
            "_lat",
            "_lon",
            F.floor(x / side).alias("_cx"),
            F.floor(y / side).alias("_cy"),
            F.floor(z / side).alias("_cz"),
        )
    )
    offsets = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
          for a, b, c in _NEIGHBOUR_OFFSETS]
    )
    probe = locations.select(
        F.col("_lat").alias("lat1"),
        F.col("_lon").alias("lon1"),
        F.explode(offsets).alias("o"),
        "_cx", "_cy", "_cz",
    ).select(
        "lat1", "lon1",
        (F.col("_cx") + F.col("o.dx")).alias("cx"),
        (F.col("_cy") + F.col("o.dy")).alias("cy"),
        (F.col("_cz") + F.col("o.dz")).alias("cz"),
    )
    build = locations.select(
        F.col("_lat").alias("lat2"),
        F.col("_lon").alias("lon2"),
        F.col("_cx").alias("cx"),
        F.col("_cy").alias("cy"),
        F.col("_cz").alias("cz"),
    )
    km = whole_km("lat1", "lon1", "lat2", "lon2")
    near = (
        probe.join(build, ["cx", "cy", "cz"])
        .select("lat1", "lon1", "lat2", "lon2", km.alias("_km"))
        .where((F.col("_km") >= min_km) & (F.col("_km") < F.lit(max_km)))
    )
    left = pts.select(F.col("_id").alias(id1), F.col("_lat").alias("lat1"), F.col("_lon").alias("lon1"))
    right = pts.select(F.col("_id").alias(id2), F.col("_lat").alias("lat2"), F.col("_lon").alias("lon2"))
    return (
        near.join(left, ["lat1", "lon1"])
        .join(right, ["lat2", "lon2"])
        .where(F.col(id1) != F.col(id2))
        .select(id1, id2, F.col("_km").alias(dist))
    )
