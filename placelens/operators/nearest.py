"""Placing posts with exact coordinates in the nearest city that people post from.

Points are put on a unit sphere and into cubes, so neither the 180th meridian
nor the poles are special.  A post first looks for cities in its own cube and
those around it, and in cubes eight times as large if there is none near.
Before points are compared, one point of each small cube shows how far away the
nearest city can be, so a post near a large city only meets the points on its
side of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.posts import US
from placelens.session import new_work_dir

EARTH_KM = 6371
#: Sides of the cubes in earth radii, from about 800 metres to all of the earth.
SIDES = [8.0 ** k / 2 ** 13 for k in range(6)]
PARTS = 8
_SLACK = 1e-9
_XYZ = ["x", "y", "z"]


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    part = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(side: float, *shift: Column) -> Column:
    return F.struct(*[(F.floor(F.col(c) / side) + (shift[i] if shift else 0)).alias(c) for i, c in enumerate(_XYZ)])


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _search(points: DataFrame, cities: DataFrame, side: float) -> DataFrame:
    """The nearest city point in the cube of each point and those around it, as far as there is any."""
    small = side / PARTS
    parts = cities.groupBy(_cube(side).alias("cube"), _cube(small).alias("part")).agg(F.min(F.struct(*_XYZ)).alias("one"))
    shifts = F.array(*[F.struct(*[F.lit(d).alias(c) for c, d in zip(_XYZ, (i, j, k))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    around = points.withColumn("shift", F.explode(shifts)).withColumn("cube", _cube(side, *[F.col(f"shift.{c}") for c in _XYZ]))
    met = around.join(parts, "cube")
    to_one = _length([F.col(c) - F.col(f"one.{c}") for c in _XYZ])
    gap = lambda c: F.greatest(F.col(f"part.{c}") * small - F.col(c), F.col(c) - (F.col(f"part.{c}") + 1) * small, F.lit(0.0))
    met = met.select("lat", "lon", "part", to_one.alias("at_most"), _length([gap(c) for c in _XYZ]).alias("at_least"))
    limits = met.groupBy("lat", "lon").agg(F.min("at_most").alias("limit"))
    open_parts = met.join(limits, ["lat", "lon"]).where(F.col("at_least") <= F.col("limit") + _SLACK).select("lat", "lon", "part")
    spots = cities.select("city", F.col("lat").alias("city_lat"), F.col("lon").alias("city_lon"), _cube(small).alias("part"))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon"))
    return open_parts.join(spots, "part").groupBy("lat", "lon").agg(F.min(F.struct(km.alias("distance_km"), "city")).alias("nearest"))


def nearest_cities(points: DataFrame, cities: DataFrame) -> DataFrame:
    """``city`` and ``distance_km`` of the nearest row of ``cities`` for each distinct ``lat`` and ``lon``.

    At equal distance the first city in code-point order counts.  Without any
    cities there are no rows.
    """
    spark, folder = points.sparkSession, new_work_dir(points.sparkSession, "nearest")
    _on_sphere(cities.select("city", "lat", "lon").distinct()).write.parquet(f"{folder}/cities")
    _on_sphere(points.select("lat", "lon").distinct()).write.parquet(f"{folder}/left/0")
    cities = spark.read.parquet(f"{folder}/cities")
    for k, side in enumerate(SIDES):
        left = spark.read.parquet(f"{folder}/left/{k}")
        if left.isEmpty():
            break
        # Whatever lies closer than the side of a cube has been met.
        chord = 2 * F.sin(F.col("nearest.distance_km") / (2 * EARTH_KM))
        _search(left, cities, side).where((chord <= side) if k < len(SIDES) - 1 else F.lit(True)).write.parquet(f"{folder}/found/round={k}")
        found = spark.read.parquet(f"{folder}/found/round={k}")
        left.join(found, ["lat", "lon"], "left_anti").write.parquet(f"{folder}/left/{k + 1}")
    else:
        k += 1
    if k == 0:
        return spark.createDataFrame([], "lat double, lon double, city string, distance_km double")
    return spark.read.parquet(f"{folder}/found").select("lat", "lon", "nearest.city", "nearest.distance_km")


def located_posts_to_cities(raw: DataFrame) -> DataFrame:
    """The nearest city for every post with coordinates whose tag names no city, such as a state or a venue.

    Cities are where other posts with coordinates were tagged with one.  Posts
    from other countries are left out.
    """
    country, place = F.col("place.country"), F.col("place.full_name")
    posts = (raw.where("geo is not null")
             .select("id", place.alias("place"), F.get("geo.coordinates", F.lit(0)).alias("lat"), F.get("geo.coordinates", F.lit(1)).alias("lon"),
                     country.alias("country"), (country.isNotNull() & PF.is_city(place)).alias("in_city"))
             .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & (F.coalesce("country", F.lit(US)) == US)))
    unplaced, cities = posts.where("not in_city"), posts.where("in_city").withColumnRenamed("place", "city")
    return (unplaced.join(nearest_cities(unplaced, cities), ["lat", "lon"], "left")
            .select("id", "place", "city", PF.state_code(F.col("city")).alias("state"), "distance_km"))
