"""Column expressions over place keys and links, on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placelens import functions as PF

PLACES = [
    ("Austin, TX", True, "TX"),
    ("Texas, USA", False, None),
    (", CA", False, None),
    ("A, CA", True, "CA"),
    ("Cañon City, CO", True, "CO"),
    ("Hood, City", False, None),
    (None, False, None),
]


@pytest.mark.parametrize("place,city,state", PLACES)
def test_city_test_and_state(spark, place, city, state):
    row = spark.createDataFrame([(place,)], "place string").select(
        PF.is_city(F.col("place")).alias("c"), PF.state_code(F.col("place")).alias("s")).first()
    assert (row["c"], row["s"]) == (city, state)


@pytest.mark.parametrize("region,code", [("US-TX", "TX"), ("US-", ""), ("US-TEXAS", "TEX"),
                                         ("us-tx", None), ("CA-ON", None), (None, None)])
def test_region_code(spark, region, code):
    row = spark.createDataFrame([(region,)], "region string").select(
        PF.region_code(F.col("region")).alias("c")).first()
    assert row["c"] == code


@pytest.mark.parametrize("url,host", [
    ("https://www.Alpha.com/a", "www.alpha.com"),
    ("http://u:p@h.example.org:8080/x", "h.example.org"),
    ("gamma.ly/z", "gamma.ly"),
    ("HTTP://A.B?c=1", "a.b"),
    ("mailto:x@y.com", "y.com"),
    ("", ""),
    (None, None),
])
def test_url_host(spark, url, host):
    row = spark.createDataFrame([(url,)], "url string").select(
        PF.url_host(F.col("url")).alias("h")).first()
    assert row["h"] == host


def test_place_key_is_exact(spark):
    row = spark.createDataFrame([(" Coeur d'Alene", "ID")], "city string, state string").select(
        PF.place_key(F.col("city"), F.col("state")).alias("k")).first()
    assert row["k"] == " Coeur d'Alene, ID"
