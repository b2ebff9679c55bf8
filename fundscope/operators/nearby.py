"""Pairs of places within a distance of each other on the globe."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def pairs_within(places: DataFrame, key: str, km: float, radius_km: float = EARTH_KM) -> DataFrame:
    """Unordered pairs of different keys at most ``km`` apart: ``a`` < ``b`` and ``distance_km`` along the sphere.

    ``places`` has one row per ``key`` with ``latitude`` and ``longitude``. Each
    place is a point in space and lies in a cube whose side is the straight line
    of that distance, so its neighbours lie in the 27 cubes around it: there is
    no edge at the date line or the poles. Every pair of cubes is visited once.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    reach = 2 * math.sin(min(km / radius_km, math.pi) / 2) * (1 + 1e-9) + 1e-12
    points = places.select(key, lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    cell = [F.floor(F.col(c) / reach).alias(f"c{c}") for c in "xyz"]
    points = points.select("*", *cell)
    near = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) >= (0, 0, 0)])
    asking = points.select("*", F.inline(near)).withColumns({f"c{c}": F.col(f"c{c}") + F.col(f"d{c}") for c in "xyz"})
    same_cell = (F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0)
    other = points.select(F.col(key).alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "cx", "cy", "cz")
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    pairs = asking.join(other, ["cx", "cy", "cz"]).filter((F.col(key) != F.col("other")) & (~same_cell | (F.col(key) < F.col("other"))))
    return pairs.select(F.least(key, "other").alias("a"), F.greatest(key, "other").alias("b"),
                        (2 * radius_km * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).alias("distance_km")).filter(F.col("distance_km") <= km)
