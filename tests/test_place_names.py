"""Matching place names against a comparison of all pairs, and against pairs labelled by hand."""

from __future__ import annotations

import random

from placelens.operators.place_names import census_partners, similar_names, suggested_lookups


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choice("ab c"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 13))) for _ in range(260)})
    left, right = names[::2], names[1::2] + names[:20]
    frame = lambda rows: spark.createDataFrame([("TX", n) for n in rows] + [("CA", "aaaa"), (None, "a"), ("TX", "")], "state string, name string")
    got = {(r.left_name, r.right_name): r.score for r in similar_names(frame(left), frame(right)).where("state = 'TX'").collect()}
    want = {(a, b): 1 - d / n for a in left for b in right if 4 * (d := distance(a, b)) <= (n := max(len(a), len(b)))}
    assert got == want and len(want) > 80


#: Made-up places with posts, each with the census place that a reader would pick, if any.
LABELLED = {
    "Saint Marys, OH": "St. Marys, OH", "Winston Salem, NC": "Winston-Salem, NC", "Coeur d Alene, ID": "Coeur d'Alene, ID", "Cañon City, CO": "Canon City, CO",
    "Pittsburg, PA": "Pittsburgh, PA", "MC ALLEN, TX": "McAllen, TX", "O Fallon, MO": "O'Fallon, MO", "Lake  Havasu City, AZ": "Lake Havasu City, AZ",
    "Riverside, PA": None, "Springdale, TX": None, "Nome, AK": None, "Brighton, CO": None,
}
OTHERS = ["Pittsford, PA", "Mission, TX", "Canyon, CO", "Ohio City, OH", "Winslow, NC", "Boulder, CO", "Nenana, AK", "Riverton, AZ", "Salem, NC"]


def test_labelled_pairs(spark):
    posts = spark.createDataFrame([(p,) for p in LABELLED] * 2 + [("Texas, USA",)], "place string")
    census = spark.createDataFrame([(p, 1) for p in [*filter(None, LABELLED.values()), *OTHERS]], "place string, pop long")
    first = {r.place: r.partner for r in census_partners(posts, census).collect() if r["rank"] == 1}
    right = sum(LABELLED[place] == partner for place, partner in first.items())
    assert right / len(first) >= 0.9 and right / sum(p is not None for p in LABELLED.values()) >= 0.8


def test_suggestions(spark):
    posts = spark.createDataFrame([("Fenburg, MA",)] * 3 + [("Fenberg, MA",)] * 2 + [("Fenbarg, MA",)] * 2 + [("Austin, TX",), ("Texas, USA",)], "place string")
    typed = [("fenburg ", " ma", "Fenburg, MA", 1.0), ("FENBURG", "Massachusetts", "Fenburg, MA", 1.0), ("Fenbirg", "MA", "Fenburg, MA", 1 - 1 / 7),
             ("fenberg", "MA", "Fenberg, MA", 1.0), ("Austin", "CA", None, None), ("Ostin", "texas", None, None), ("Asutin", "tx", None, None), (None, "TX", None, None),
             ("", "TX", None, None), ("Austin", None, None, None), ("Austin", "TX", "found", None)]
    requests = spark.createDataFrame([(i, city, state) for i, (city, state, *_) in enumerate(typed)], "request_id long, city string, state string")
    got = {r.request_id: (r.suggestion, r.score) for r in suggested_lookups(requests, posts).collect()}
    assert got == {i: row[2:] for i, row in enumerate(typed) if row[2] != "found"}
