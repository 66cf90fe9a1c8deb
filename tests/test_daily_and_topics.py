"""The daily load, the job from raw lines and the topic reports on small made-up posts."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from placelens.operators import frequencies as FQ
from placelens.operators import topics as TP
from placelens.plans import batch as B
from placelens.plans import daily as DL
from placelens.plans import jobs
from placelens.sources.store import TableStore
from placelens.sources.tables import POST_SCHEMA


def post(id, day, text, place="Riverside, CA", url=None, **more):
    # A made-up post, collected at noon of a day in March 2026.
    return {"id": id, "text": text, "collected_at": f"2026-03-{day:02d}T12:00:00Z", "place": {"country": "United States", "full_name": place},
            "user": {"followers_count": id, "statuses_count": id}, "entities": {"urls": [{"expanded_url": url}] if url else []}, **more}


def frame(spark, posts):
    return spark.read.schema(POST_SCHEMA).json(spark.sparkContext.parallelize([json.dumps(p) for p in posts]))


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([("the",)], "term string"), spark.createDataFrame([(1, "com")], "line_no int, rule string")


def means(days):
    return {r["place"]: (r["batch_date"], r["avg_followers"]) for r in DL.newest_metrics(days).collect()}


def items(days, table):
    return sorted((r["place"], r["item"], r["freq"]) for r in DL.newest_items(days, table).collect())


def test_a_day_replaces_only_what_it_has(spark, lists):
    days = [post(1, 2, "#old tag", url="http://www.alpha.com/a"), post(2, 3, "no tag or link"), post(3, 2, "#kept", "Austin, TX")]
    out = tempfile.mkdtemp(prefix="daily-")
    # The first run sees one day only, as if it had stopped there; the second goes on with the other.
    DL.load_days(frame(spark, [days[0], days[2]]), *lists, out)
    loaded = DL.load_days(frame(spark, days), *lists, out)
    assert means(loaded) == {"Riverside, CA": (dt.date(2026, 3, 3), 2.0), "Austin, TX": (dt.date(2026, 3, 2), 3.0)}
    assert items(loaded, B.DOMAINS) == [("Riverside, CA", "alpha", 1)]
    assert items(loaded, B.HASHTAGS) == [("Austin, TX", "kept", 1)]
    versions = TableStore(spark, out).versions(DL.BY_DAY)
    assert len(versions) == 2
    # The day that was stored first is not computed again, and a run without new posts writes nothing.
    assert {r["day"] for r in spark.read.parquet(versions[1].path).select("day").collect()} == {dt.date(2026, 3, 3)}
    DL.load_days(frame(spark, days), *lists, out)
    assert TableStore(spark, out).versions(DL.BY_DAY) == versions


def test_posts_that_come_later_the_same_day_count(spark, lists):
    noon = [post(1, 2, "#a"), post(9, 1, "#before", "Austin, TX")]
    night = [*noon, post(3, 2, "#b"), post(3, 2, "#b"), post(5, 2, "#c", "Only at night, TX")]
    out, whole = tempfile.mkdtemp(prefix="daily-"), tempfile.mkdtemp(prefix="daily-")
    DL.load_days(frame(spark, noon), *lists, out)
    # The evening run only sees the day that is not over yet.
    again = sorted(map(tuple, DL.load_days(frame(spark, [p for p in night if p["id"] != 9]), *lists, out).collect()), key=repr)
    assert again == sorted(map(tuple, DL.load_days(frame(spark, night), *lists, whole).collect()), key=repr)
    assert means(DL.read_days(spark, out))["Only at night, TX"] == (dt.date(2026, 3, 2), 5.0)


def test_a_failed_load_changes_no_table(spark, lists):
    out = tempfile.mkdtemp(prefix="daily-")
    before = sorted(map(tuple, DL.load_days(frame(spark, [post(1, 2, "#a")]), *lists, out).collect()), key=repr)
    store = TableStore(spark, out)
    broken = DL.day_tables(frame(spark, [post(1, 2, "#b"), post(2, 3, "#c")]), *lists).withColumn("value", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        store.replace_groups(broken.withColumn("checksum", F.lit("x")), DL.BY_DAY, "day", ["table_name", "place", "rank"])
    assert sorted(map(tuple, DL.read_days(spark, out).collect()), key=repr) == before
    # The next load goes on as if nothing had happened.
    assert means(DL.load_days(frame(spark, [post(2, 3, "#c")]), *lists, out)) == {"Riverside, CA": (dt.date(2026, 3, 3), 2.0)}


def test_lists_without_items_have_one_empty_entry(spark, lists, monkeypatch):
    # Made-up posts: one without items, one whose only phrase is a stop term, one with a bare '#', one with both lists.
    posts = [post(1, 2, "no"), post(2, 2, "red car #a", "Austin, TX"), post(3, 2, "#", "Waco, TX"), post(4, 2, "blue car #b", "Reno, NV"),
             post(5, 3, "blue car", "Reno, NV"), post(6, 3, None, "Reno, NV")]
    stop = spark.createDataFrame([("red car",), ("a",), (" The ",)], "term string")
    ranked = []
    monkeypatch.setattr(DL, "rank_frequencies", lambda freq, **more: ranked.append(freq) or FQ.rank_frequencies(freq, **more))
    days = DL.day_tables(frame(spark, posts), stop, lists[1])
    got = sorted((r["day"].day, r["place"], r["table_name"], r["rank"], r["item"], r["value"]) for r in days.where("rank > 0").collect())
    assert got == [
        (2, "Austin, TX", "hashtags", 1, "a", 1.0), (2, "Austin, TX", "keywords", 1, "", 0.0),
        (2, "Reno, NV", "hashtags", 1, "b", 1.0), (2, "Reno, NV", "keywords", 1, "blue car", 1.0),
        (2, "Riverside, CA", "hashtags", 1, "", 0.0), (2, "Riverside, CA", "keywords", 1, "", 0.0),
        (2, "Waco, TX", "hashtags", 1, "", 1.0), (2, "Waco, TX", "keywords", 1, "", 0.0),
        (3, "Reno, NV", "hashtags", 1, "", 0.0), (3, "Reno, NV", "keywords", 1, "blue car", 1.0)]
    # Totals are read once for the hosts, once for both lists and once for the places.
    plan = ranked[0]._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[day", plan)) == 3


def test_look_ups_read_the_stored_days_once_per_table(spark, monkeypatch):
    folder, date = tempfile.mkdtemp(prefix="look-ups-"), dt.date
    # Made-up entries: Reno has no domains on its newest day; Waco has no grade and more domains than are shown.
    entries = [(date(2026, 3, day), name, "Reno, NV", 0, None, float(day)) for day in (2, 3) for name in B.METRIC_TABLES]
    entries += [(date(2026, 3, 2), B.DOMAINS, "Reno, NV", 1, "alpha", 4.0), (date(2026, 3, 2), "avggradebycity", "Waco, TX", 0, None, None)]
    entries += [(date(2026, 3, 2), B.DOMAINS, "Waco, TX", i + 1, f"d{i:02d}", 1.0) for i in range(12)]
    spark.createDataFrame(entries, DL.ENTRY).write.parquet(f"{folder}/days")
    requests = [(1, "Reno", "NV"), (2, "Reno", "NV"), (3, "Waco", "TX"), (4, "Nowhere", "TX"), (5, None, "TX")]
    spark.createDataFrame(requests, "request_id long, city string, state string").write.parquet(f"{folder}/profile_requests.parquet")
    spark.createDataFrame([(1, "Reno, NV", 2, 50.0, 7)], "tract_id long, place string, households long, income double, pop long").write.parquet(f"{folder}/census_tracts.parquet")
    monkeypatch.setattr(jobs, "place_tables_by_day", lambda *_: spark.read.parquet(f"{folder}/days"))
    profiles = jobs.stored_city_profiles(spark, folder)
    reno = ("Reno, NV", date(2026, 3, 3), 3.0, 50.0, 7, 3.0, 3.0, 3.0, ["alpha -- 4"])
    waco = ("Waco, TX", date(2026, 3, 2), *[None] * 6, [f"d{i:02d} -- 1" for i in range(10)])
    assert sorted(map(tuple, profiles.collect())) == [(1, *reno), (2, *reno), (3, *waco), (4, "Nowhere, TX", *[None] * 8), (5, *[None] * 9)]
    # One scan for the means, and two for the domains: one finds the newest day.
    assert len(re.findall(r"Relation \[day", profiles._jdf.queryExecution().optimizedPlan().toString())) == 3


def test_no_posts_give_no_days(spark, lists):
    out = tempfile.mkdtemp(prefix="daily-")
    assert DL.load_days(frame(spark, []), *lists, out).count() == 0
    assert TableStore(spark, out).versions(DL.BY_DAY) == []


def test_tables_from_raw_lines(spark, lists):
    lines = [json.dumps(post(1, 2, "#a #b", url="http://alpha.com")), json.dumps(post(2, 2, "#b")), '{"id": 3', "",
             json.dumps(post(4, 2, "#x", geo={"type": "Point", "coordinates": [1.0, 2.0]}))]
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    out = tempfile.mkdtemp(prefix="lines-")
    got = sorted((r["table_name"], r["rank"], r["item"], r["value"]) for r in B.run_from_lines(raw, *lists, out).collect()
                 if r["table_name"] in (B.HASHTAGS, B.DOMAINS, "avgfollowersbycity"))
    assert got == [("avgfollowersbycity", 0, None, 1.5), ("domainsbycity", 1, "alpha", 1.0), ("hashtags", 1, "b", 2.0), ("hashtags", 2, "a", 1.0)]
    assert {r["reason"] for r in TableStore(spark, out).read("quarantine").collect()} == {"empty", "malformed"}


def test_distinctive_keywords(spark):
    rows = [("A", "x", 6), ("A", "all", 2), ("B", "y", 6), ("B", "all", 2)]
    got = TP.distinctive_keywords(spark.createDataFrame(rows, "place string, item string, freq long")).collect()
    assert sorted((r["place"], r["rank"], r["item"], r["score"]) for r in got) == [
        ("A", 1, "x", round(12 * math.log(2), 6)), ("B", 1, "y", round(12 * math.log(2), 6))]


def test_topic_incomes(spark):
    freq = spark.createDataFrame([("A", "x", 3), ("B", "x", 1), ("C", "x", 9), ("D", "x", 9)], "place string, item string, freq long")
    census = spark.createDataFrame([("A", 100.0), ("B", 200.0), ("C", None)], "place string, income double")
    assert [tuple(r) for r in TP.topic_incomes({"hashtag": freq}, census).collect()] == [("hashtag", "x", 2, 4, 125.0)]


def test_residents(spark):
    posts = spark.createDataFrame([(1, 7, "B, CA"), (1, 7, "B, CA"), (2, 7, "A, CA"), (3, 8, "B, CA"), (4, None, "C, CA"), (5, 8, "Texas, USA")],
                                  "id long, user_id long, place string")
    census = spark.createDataFrame([("A, CA", 500), ("B, CA", 0)], "place string, pop long")
    got = {r["place"]: (r["authors"], r["pop"], r["authors_per_1000"]) for r in TP.residents_by_place(posts, census).collect()}
    assert got == {"A, CA": (1, 500, 2.0), "B, CA": (1, 0, None)}


def test_located_post_map(spark):
    at = lambda lat, lon: {"geo": {"type": "Point", "coordinates": [lat, lon]}}
    posts = [post(1, 2, "The cat sat on the mat.", **at(37.9, -0.1)), post(2, 2, "!!!", **at(-1.0, 3.0)), post(3, 2, "Hi.", **at(91.0, 0.0)), post(4, 2, "Hi.")]
    got = {(r["level"], r["lat_cell"], r["lon_cell"]): (r["posts"], r["avg_grade"]) for r in TP.located_post_map(frame(spark, posts)).collect()}
    assert {k for k in got if k[0] == 1} == {(1, 37, -1), (1, -1, 3)} and len(got) == 6
    assert got[1, -1, 3] == (1, None) and got[1, 37, -1][1] == pytest.approx(-1.4, abs=0.2)
