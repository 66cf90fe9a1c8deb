"""Drill-down matching, census roll-ups and look-ups on small made-up rows."""

from __future__ import annotations

import pytest

from placelens.operators import census as CE
from placelens.operators import reports as R


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame(
        [("Austin, TX", 1.0, 10), ("Dallas, TX", 2.0, 20), ("Fresno, CA", 3.0, 30), ("X", 4.0, 40)],
        "place string, income double, pop long")


REGIONS = [
    ("US-TX", {"Austin, TX", "Dallas, TX"}),
    ("US-TX ", set()),
    ("us-tx", set()),
    ("US-", {"Austin, TX", "Dallas, TX", "Fresno, CA", "X"}),
    ("US", set()),
    ("CA-ON", set()),
    ("US-ZZ", set()),
    ("US-X", {"Austin, TX", "Dallas, TX", "X"}),
    (None, set()),
]


@pytest.mark.parametrize("region,places", REGIONS)
def test_drilldown_regions(spark, cities, region, places):
    requests = spark.createDataFrame([(1, region)], "request_id long, region string")
    got = {r["place"] for r in R.state_income_drilldown(requests, cities).collect()}
    assert got == places


def test_census_edges(spark):
    tracts = spark.createDataFrame([
        (1, "A, CA", 100, 50000, 300), (1, "A, CA", 100, 50000, 300),   # an exact copy
        (2, "A, CA", 300, None, 700),                                    # no income
        (3, "B, CA", 0, 40000, 5),                                       # no households
        (4, "C, NV", 50, None, 80),                                      # no income at all
        (5, "Texas, USA", 10, 1000, 20),                                 # not city-shaped
    ], "tract_id long, place string, households long, income long, pop long")
    city = {r["place"]: (r["income"], r["pop"]) for r in CE.census_by_city(tracts).collect()}
    assert city == {"A, CA": (50000.0, 1000), "B, CA": (None, 5), "C, NV": (None, 80),
                    "Texas, USA": (1000.0, 20)}
    state = {r["state"]: r["income"] for r in CE.census_by_state(tracts).collect()}
    assert state == {"CA": 50000.0, "NV": None}
    rolled = {(r["level"], r["name"]): (r["income"], r["pop"])
              for r in CE.census_rollup(tracts).collect()}
    assert rolled[("state", "CA")] == (50000.0, 1005)
    assert ("state", "SA") not in rolled


def test_lookup_keys_are_exact(spark):
    posts = spark.createDataFrame([("Fenburg, MA",), ("Coeur d'Alene, ID",), ("Cañon City, CO",)],
                                  "place string")
    requests = spark.createDataFrame(
        [(1, "Fenburg", "MA"), (2, "fenburg", "MA"), (3, "Coeur d'Alene", "ID"),
         (4, "Cañon City", "CO"), (5, None, "MA"), (6, " Fenburg", "MA"), (7, "Fenburg", "MA")],
        "request_id long, city string, state string")
    got = {r["request_id"]: (r["place"], r["found"]) for r in R.lookup_place(requests, posts).collect()}
    assert got == {1: ("Fenburg, MA", True), 2: ("fenburg, MA", False),
                   3: ("Coeur d'Alene, ID", True), 4: ("Cañon City, CO", True),
                   5: (None, False), 6: (" Fenburg, MA", False), 7: ("Fenburg, MA", True)}


def test_map_data_sets_take_a_number_of_rows(spark):
    states = spark.createDataFrame([("TX", 2.0), ("AL", 1.0), ("CA", 3.0)], "state string, income double")
    assert [r.region for r in R.state_income_map(states, limit=2).collect()] == ["US-AL", "US-CA"]
    assert R.state_income_map(states).count() == 3
