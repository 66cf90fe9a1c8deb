"""The hand-written fixture: a dozen made-up posts with known results."""

from __future__ import annotations

import json

import pytest

from placelens.operators import domains as D
from placelens.operators import frequencies as FQ
from placelens.operators import metrics as M
from placelens.operators import reports as R
from placelens.operators import text as TX
from placelens.operators.posts import linked_posts, us_posts
from placelens.sources.tables import POST_SCHEMA

# Made-up posts for the test; ids 9-11 must drop out of the analysed population.
POSTS = [
    {"id": 1, "text": "The cat sat on the mat.", "place": {"country": "United States", "full_name": "Riverside, CA"}, "user": {"followers_count": 10, "statuses_count": 100}, "entities": {"urls": [{"expanded_url": "https://www.alpha.com/a"}, {"expanded_url": "https://second.com"}]}},
    {"id": 2, "text": "Go #Spark #spark #data!", "place": {"country": "United States", "full_name": "Riverside, CA"}, "user": {"followers_count": 20, "statuses_count": 200}, "entities": {"urls": [{"expanded_url": "http://news.beta.co.uk/x"}]}},
    {"id": 3, "text": "Café #spark\n#two # end", "place": {"country": "United States", "full_name": "Riverside, CA"}, "user": {"statuses_count": 300}, "entities": {"urls": [{"expanded_url": "http://m.alpha.org:8080/a b"}]}},
    {"id": 4, "text": "日本語", "place": {"country": "United States", "full_name": "Riverside, CA"}, "user": {"followers_count": 30, "statuses_count": 400}, "entities": {"urls": []}},
    {"id": 5, "text": "Big data is big data and big fun", "place": {"country": "United States", "full_name": "Austin, TX"}, "user": {"followers_count": 5, "statuses_count": 50}, "entities": {"urls": [{"expanded_url": "gamma.ly/z"}]}},
    {"id": 6, "text": "!!!", "place": {"country": "United States", "full_name": "Quiet, NV"}, "user": {"followers_count": 1, "statuses_count": 1}},
    {"id": 7, "text": "Hello there.", "place": {"country": "United States", "full_name": "Texas, USA"}, "user": {"followers_count": 2, "statuses_count": 2}},
    {"id": 8, "text": "Hi.", "place": {"country": "United States", "full_name": "Cañon City, CO"}, "user": {"followers_count": 3, "statuses_count": 3}},
    {"id": 9, "text": "#geo", "geo": {"type": "Point", "coordinates": [34.0, -117.0]}, "place": {"country": "United States", "full_name": "Riverside, CA"}},
    {"id": 10, "text": "#ca", "place": {"country": "Canada", "full_name": "Toronto, Ontario"}},
    {"id": 11, "text": "#none"},
    {"id": 12, "text": None, "place": {"country": "United States", "full_name": "Austin, TX"}, "user": {"followers_count": 15, "statuses_count": 150}, "entities": {"urls": [{"expanded_url": None}]}},
]
STOP = ["a", "and", "in", "is", "of", "the", "to"]
SUFFIXES = ["co.uk", "com", "net", "org", "ly"]


@pytest.fixture(scope="module")
def raw(spark):
    lines = spark.sparkContext.parallelize([json.dumps(p) for p in POSTS])
    return spark.read.schema(POST_SCHEMA).json(lines)


@pytest.fixture(scope="module")
def posts(raw):
    return us_posts(raw)


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([(t,) for t in STOP], "term string")


@pytest.fixture(scope="module")
def rules(spark):
    return D.suffix_rules(spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(SUFFIXES)], "line_no int, rule string"))


def test_population(posts):
    assert sorted(r["id"] for r in posts.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 12]


def test_place_metrics(posts):
    got = {r["place"]: r for r in M.place_metrics(posts).collect()}
    assert set(got) == {"Austin, TX", "Cañon City, CO", "Quiet, NV", "Riverside, CA", "Texas, USA"}
    expect = {
        "Austin, TX": (2.3, 32.0, 10.0, 100.0),
        "Cañon City, CO": (-3.4, 3.0, 3.0, 3.0),
        "Quiet, NV": (None, 3.0, 1.0, 1.0),
        "Riverside, CA": (-29 / 30, 16.75, 20.0, 250.0),
        "Texas, USA": (2.9, 12.0, 2.0, 2.0),
    }
    for place, values in expect.items():
        row = got[place]
        for col, want in zip(M.METRIC_COLUMNS, values):
            if want is None:
                assert row[col] is None, (place, col)
            else:
                assert row[col] == pytest.approx(want), (place, col)


def test_post_grades(posts):
    got = {r["id"]: r["grade_tenths"] for r in TX.post_grades(posts).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [-14, 7, -22, None]
    assert got[12] is None


def test_hashtags(posts):
    packed = FQ.fill_empty_places(
        FQ.pack_frequencies(FQ.hashtags_by_place(posts), "hashlist", "freqlist"),
        posts, "hashlist", "freqlist")
    got = {r["place"]: (r["hashlist"], r["freqlist"]) for r in packed.collect()}
    assert got["Riverside, CA"] == (["", "data!", "spark", "spark\n#two"], [1, 1, 1, 1])
    for place in ["Austin, TX", "Cañon City, CO", "Quiet, NV", "Texas, USA"]:
        assert got[place] == ([""], [0])


def test_keywords(posts, stop):
    got = {(r["place"], r["item"]): r["freq"]
           for r in FQ.keywords_by_place(posts, stop).collect()}
    assert got == {("Austin, TX", "big"): 3, ("Austin, TX", "big data"): 2,
                   ("Austin, TX", "big fun"): 1, ("Riverside, CA", "cat sat on"): 1,
                   ("Texas, USA", "hello there"): 1}


def test_domains(posts, rules):
    got = {(r["place"], r["item"]): r["freq"] for r in D.domains_by_place(posts, rules).collect()}
    assert got == {("Riverside, CA", "alpha"): 2, ("Riverside, CA", "beta"): 1,
                   ("Austin, TX", "gamma"): 1}


def test_linked_posts_keep_null_first_link(posts):
    got = {r["id"]: (r["url_count"], r["first_url"]) for r in linked_posts(posts).collect()}
    assert got[12] == (1, None)
    assert 4 not in got


def test_city_grade_map(posts):
    got = sorted(r["place"] for r in R.city_grade_map(M.avg_grade_by_place(posts)).collect())
    assert got == ["Austin, TX", "Caon City, CO", "Riverside, CA"]


def test_formatted_profiles(spark, posts, rules):
    requests = spark.createDataFrame(
        [(1, "Austin", "TX"), (2, "Nowhere", "ZZ"), (3, None, "CA"), (4, "Coeur d'Alene", "ID")],
        "request_id long, city string, state string")
    census = spark.createDataFrame([("Austin, TX", 1234567.495, 10)], "place string, income double, pop long")
    top = FQ.label_top_items(FQ.top_k_by_place(D.domains_by_place(posts, rules)))
    prof = R.city_profiles(requests, M.place_metrics(posts), census, top)
    got = {r["request_id"]: r for r in R.format_profiles(prof).collect()}
    assert got[1]["avg_grade"] == "2.30"
    assert got[1]["avg_income"] == "1234567.50"
    assert got[1]["population"] == "10"
    assert got[1]["domains"] == ["gamma -- 1"]
    assert got[2]["place"] == "Nowhere, ZZ" and got[2]["avg_grade"] == "No Data"
    assert got[2]["domains"] == ["No Data -- 0"]
    assert got[3]["place"] == "No Data"
    assert got[4]["place"] == "Coeur d'Alene, ID"
