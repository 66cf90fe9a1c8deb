"""The nearest city against a comparison with every city; all points are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from placelens.operators.nearest import located_posts_to_cities, nearest_cities


def km(a, b):
    half = lambda x, y: math.sin(math.radians(x - y) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half(a[0], b[0]) + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * half(a[1], b[1]))))


def test_nearest_city_equals_brute_force(spark):
    rng = random.Random(9)
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    # A dense city, villages all over the world, and points on both sides of the 180th meridian and at the poles.
    cities = [("Dense, AA", 40 + rng.gauss(0, 0.05), -100 + rng.gauss(0, 0.05)) for _ in range(600)]
    cities += [(f"Village {i}, BB", *anywhere()) for i in range(60)] + [("West, CC", 52.0, -179.999), ("Also West, CC", 52.0, -179.999), ("Pole, DD", 90.0, 12.0)]
    points = [(40 + rng.gauss(0, 0.5), -100 + rng.gauss(0, 0.5)) for _ in range(150)] + [anywhere() for _ in range(80)]
    points += [(52.0, 179.999), (52.0, 180.0), (52.0, -180.0), (90.0, -77.0), (-90.0, 0.0), cities[0][1:]]
    got = {(r.lat, r.lon): (r.city, r.distance_km) for r in nearest_cities(
        spark.createDataFrame(points * 2, "lat double, lon double"), spark.createDataFrame(cities * 2, "city string, lat double, lon double")).collect()}
    assert len(got) == len(set(points))
    for point in points:
        distance, city = min((km(point, c[1:]), c[0]) for c in cities)
        assert got[point][0] == city and got[point][1] == pytest.approx(distance, abs=1e-6)


def test_which_posts_are_placed(spark):
    at = lambda *c: ("Point", list(c))
    us = "United States"
    rows = [
        (1, at(10.0, 10.0), ("Austin, TX", us)), (2, at(10.0, 10.1), ("Texas, USA", us)), (3, at(10.0, 10.2), None), (3, at(10.0, 10.2), None),
        (4, at(10.0, 10.0), ("Paris, FR", "France")), (5, at(95.0, 10.0), None), (6, None, ("Texas, USA", us)), (7, at(10.0, 10.0), ("Lost, TX", None)), (8, at(float("nan"), 1.0), None)]
    schema = "id long, geo struct<type: string, coordinates: array<double>>, place struct<full_name: string, country: string>"
    raw = spark.createDataFrame(rows, schema)
    got = sorted((r.id, r.place, r.city, r.state, round(r.distance_km)) for r in located_posts_to_cities(raw).collect())
    assert got == [(2, "Texas, USA", "Austin, TX", "TX", 11), (3, None, "Austin, TX", "TX", 22), (3, None, "Austin, TX", "TX", 22), (7, "Lost, TX", "Austin, TX", "TX", 0)]
    without = located_posts_to_cities(raw.where("id <> 1")).collect()
    assert len(without) == 4 and {(r.city, r.state, r.distance_km) for r in without} == {(None, None, None)}
