"""Whole jobs: batch place tables, daily upserts, ranking and approximations."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placelens.operators import frequencies as FQ
from placelens.plans import batch as B
from placelens.plans import daily as DL
from placelens.plans import jobs
from placelens.sources import tables as T
from placelens.sources.store import TableStore

from .conftest import tables_dir


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.01")


def test_place_tables_batch_matches_parts_and_reruns(spark, d):
    raw = T.read_table(spark, d, T.POSTS)
    stop = T.read_table(spark, d, T.STOP_TERMS)
    rules = T.read_table(spark, d, T.DOMAIN_SUFFIXES)
    out = tempfile.mkdtemp(prefix="tables-")
    wide = by_key(B.run_place_tables(raw, stop, rules, out), "place")
    metrics = by_key(jobs.place_metrics(spark, d), "place")
    keywords = by_key(jobs.packed_keywords(spark, d), "place")
    hashtags = by_key(jobs.packed_hashtags(spark, d), "place")
    domains = by_key(jobs.packed_domains(spark, d), "place")
    assert wide.keys() == metrics.keys() == keywords.keys() == hashtags.keys()
    for (place,), row in wide.items():
        for c in ["avg_grade", "avg_tweet_length", "avg_followers", "avg_statuses"]:
            a, b = row[c], metrics[(place,)][c]
            assert (a is None and b is None) or math.isclose(a, b), (place, c)
        assert row["wordlist"] == keywords[(place,)]["wordlist"]
        assert row["keyword_freqs"] == keywords[(place,)]["freqlist"]
        assert row["hashlist"] == hashtags[(place,)]["hashlist"]
        assert row["hashtag_freqs"] == hashtags[(place,)]["freqlist"]
        dom = domains.get((place,))
        assert row["domainlist"] == (dom["wordlist"] if dom else None)
        assert row["domain_freqs"] == (dom["freqlist"] if dom else None)
    # Seven tables, each keyed by place; a rerun leaves the rows unchanged.
    store = TableStore(spark, out)
    assert all(store.latest(t) is not None for t in B.ALL_TABLES)
    again = by_key(B.run_place_tables(raw, stop, rules, out), "place")
    assert again == wide


def test_daily_upserts_keep_last_batch_per_place(spark, d):
    raw = T.read_table(spark, d, T.POSTS)
    stop = T.read_table(spark, d, T.STOP_TERMS)
    rules = T.read_table(spark, d, T.DOMAIN_SUFFIXES)
    out = tempfile.mkdtemp(prefix="daily-")
    got = by_key(DL.newest_metrics(DL.load_days(raw, stop, rules, out)), "place")
    # Brute force: each place's values come from the last day it occurs in.
    rows = pq.read_table(f"{d}/posts.parquet").to_pylist()
    last_day = {}
    for r in rows:
        p = r["place"]
        if r["geo"] is None and p and p["country"] == "United States" and p["full_name"]:
            day = r["collected_at"].astimezone(dt.timezone.utc).date()
            last_day[p["full_name"]] = max(day, last_day.get(p["full_name"], day))
    assert {k[0]: v["batch_date"] for k, v in got.items()} == last_day
    from placelens.operators.metrics import place_metrics
    from placelens.operators.posts import us_posts
    for place, day in list(last_day.items())[:5]:
        start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
        one_day = raw.where((F.col("collected_at") >= start)
                            & (F.col("collected_at") < start + dt.timedelta(days=1)))
        want = by_key(place_metrics(us_posts(one_day)), "place")[(place,)]
        for c in ["avg_grade", "avg_tweet_length", "avg_followers", "avg_statuses"]:
            a, b = got[(place,)][c], want[c]
            assert (a is None and b is None) or math.isclose(a, b), (place, c)
    # Re-applying everything commits nothing new and changes nothing.
    versions = TableStore(spark, out).versions(DL.BY_DAY)
    again = by_key(DL.newest_metrics(DL.load_days(raw, stop, rules, out)), "place")
    assert again == got
    assert TableStore(spark, out).versions(DL.BY_DAY) == versions


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_rank_frequencies_matches_sorted_order(spark, d, partitions):
    freq = jobs.keywords_by_place(spark, d)
    ranked = by_key(FQ.rank_frequencies(freq, partitions), "place", "item")
    per_place = {}
    for (place, item), r in ranked.items():
        per_place.setdefault(place, []).append((-r["freq"], item.encode("utf-8"), r["rank"]))
    for place, entries in per_place.items():
        entries.sort()
        assert [e[2] for e in entries] == list(range(1, len(entries) + 1)), place


def test_top_k_and_packed_agree(spark, d):
    top = jobs.top_keywords_by_place(spark, d).collect()
    packed = by_key(jobs.packed_keywords(spark, d), "place")
    for r in top:
        entry = packed[(r["place"],)]
        assert entry["wordlist"][r["rank"] - 1] == r["item"]
        assert entry["freqlist"][r["rank"] - 1] == r["freq"]
    for (place,), entry in packed.items():
        assert len(entry["wordlist"]) == len(entry["freqlist"])
        assert entry["freqlist"] == sorted(entry["freqlist"], reverse=True)


def test_approximations_within_bounds(spark, d):
    exact_authors = {}
    for r in pq.read_table(f"{d}/posts.parquet").to_pylist():
        p = r["place"]
        if r["geo"] is None and p and p["country"] == "United States" and p["full_name"]:
            s = exact_authors.setdefault(p["full_name"], set())
            if r["user"] and r["user"]["id"] is not None:
                s.add(r["user"]["id"])
    for r in jobs.approx_distinct_authors_by_place(spark, d).collect():
        exact = len(exact_authors[r["place"]])
        assert abs(r["authors"] - exact) <= 0.05 * exact + 1
    grades = {}
    for r in jobs.post_grades(spark, d).collect():
        if r["grade"] is not None:
            grades.setdefault(r["place"], []).append(r["grade"])
    for r in jobs.approx_grade_quantiles_by_place(spark, d).collect():
        g = sorted(grades[r["place"]])
        n = len(g)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_income_model_recovers_exact_fit(spark):
    from placelens.operators.models import income_from_post_metrics
    # Made-up cities whose income is an exact linear function of the metrics.
    rows = []
    for i in range(12):
        g, l, f, s = float(i % 5), float(10 + i * 3), float((i * 7) % 11), float(100 + i * i)
        rows.append((f"C{i}, ST", g, l, f, s, 1000 + 2 * g - 3 * l + 5 * f + 0.5 * s))
    df = spark.createDataFrame(rows, "place string, avg_grade double, avg_tweet_length double, "
                                     "avg_followers double, avg_statuses double, income double")
    got = {r["term"]: r["value"] for r in income_from_post_metrics(df).collect()}
    want = {"intercept": 1000, "avg_grade": 2, "avg_tweet_length": -3, "avg_followers": 5,
            "avg_statuses": 0.5, "r2": 1.0}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k
    assert income_from_post_metrics(df.limit(5)).count() == 0


def test_paged_packing_concatenates_to_packed(spark, d):
    freq = jobs.keywords_by_place(spark, d)
    whole = by_key(FQ.pack_frequencies(freq), "place")
    pages = {}
    for r in FQ.pack_frequencies_paged(freq, page_size=7, partitions=5).collect():
        assert len(r["wordlist"]) <= 7
        pages.setdefault(r["place"], []).append((r["page"], r["wordlist"], r["freqlist"]))
    assert pages.keys() == {k[0] for k in whole}
    for place, entries in pages.items():
        entries.sort()
        assert [p for p, _, _ in entries] == list(range(1, len(entries) + 1))
        assert sum((w for _, w, _ in entries), []) == whole[(place,)]["wordlist"]
        assert sum((f for _, _, f in entries), []) == whole[(place,)]["freqlist"]


def test_profiles_from_stored_tables_equal_direct(spark, d):
    from placelens.operators import census as CE
    from placelens.operators import reports as R
    raw = T.read_table(spark, d, T.POSTS)
    out = tempfile.mkdtemp(prefix="tables-")
    wide = B.run_place_tables(raw, T.read_table(spark, d, T.STOP_TERMS),
                              T.read_table(spark, d, T.DOMAIN_SUFFIXES), out)
    requests = T.read_table(spark, d, T.PROFILE_REQUESTS)
    stored = by_key(R.city_profiles_from_tables(
        requests, wide, CE.census_by_city(T.read_table(spark, d, T.CENSUS_TRACTS))), "request_id")
    direct = by_key(jobs.city_profiles(spark, d), "request_id")
    assert stored.keys() == direct.keys()
    for key, row in direct.items():
        for c, v in row.items():
            w = stored[key][c]
            if isinstance(v, float):
                assert w is not None and math.isclose(v, w), (key, c)
            else:
                assert v == w, (key, c)


def test_followers_median_and_top_tags_within_bounds(spark, d):
    from collections import Counter

    from . import brute
    followers: dict = {}
    tags: Counter = Counter()
    for r in pq.read_table(f"{d}/posts.parquet").to_pylist():
        p = r["place"]
        if r["geo"] is not None or not p or p["country"] != "United States" or not p["full_name"]:
            continue
        name = p["full_name"]
        if r["text"] is not None:
            tags.update(brute.post_tags(r["text"]))
        if len(name) > 4 and name[-4] == "," and r["user"] and r["user"]["followers_count"] is not None:
            followers.setdefault(name[-2:], []).append(r["user"]["followers_count"])
    got = {r["state"]: (r["n"], r["median"]) for r in jobs.approx_followers_median_by_state(spark, d).collect()}
    assert got.keys() == followers.keys()
    for state, values in followers.items():
        values.sort()
        n = len(values)
        assert got[state][0] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == got[state][1]]
        assert ranks and min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= 0.01 * n + 1
    total = sum(tags.values())
    top = jobs.approx_top_hashtags(spark, d).collect()
    assert len(top) <= 20 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["posts"] - tags[r["item"]]) <= 0.001 * total
    twentieth = sorted(tags.values(), reverse=True)[min(19, len(tags) - 1)]
    listed = {r["item"] for r in top}
    for tag, n in tags.items():
        if n > twentieth + 0.002 * total:
            assert tag in listed, tag


def test_batch_job_with_paged_lists(spark, d):
    raw = T.read_table(spark, d, T.POSTS)
    stop = T.read_table(spark, d, T.STOP_TERMS)
    rules = T.read_table(spark, d, T.DOMAIN_SUFFIXES)
    whole = by_key(B.run_place_tables(raw, stop, rules, tempfile.mkdtemp(prefix="tables-")), "place")
    out = tempfile.mkdtemp(prefix="paged-")
    metrics = B.run_place_tables(raw, stop, rules, out, page_size=5)
    assert {k for k in by_key(metrics, "place")} == set(whole)
    store = TableStore(spark, out)
    for table, column, wide_list, wide_freqs in [
            (B.KEYWORDS, "wordlist", "wordlist", "keyword_freqs"),
            (B.HASHTAGS, "hashlist", "hashlist", "hashtag_freqs"),
            (B.DOMAINS, "wordlist", "domainlist", "domain_freqs")]:
        pages: dict = {}
        for r in store.read(table).collect():
            assert len(r[column]) <= 5
            pages.setdefault(r["place"], []).append((r["page"], r[column], r["freqlist"]))
        for (place,), row in whole.items():
            if row[wide_list] is None:
                assert place not in pages
                continue
            entries = sorted(pages[place])
            assert [p for p, _, _ in entries] == list(range(1, len(entries) + 1))
            assert sum((w for _, w, _ in entries), []) == row[wide_list], (table, place)
            assert sum((f for _, _, f in entries), []) == row[wide_freqs], (table, place)


def test_command_line_entry_writes_the_tables(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    B.main([tables_dir("sf0.001"), out])
    assert "stored tables for" in capsys.readouterr().out
    store = TableStore(spark, out)
    assert all(store.latest(t) is not None for t in B.ALL_TABLES)


def test_rank_frequencies_is_repeatable(spark, d):
    freq = jobs.hashtags_by_place(spark, d)
    first = by_key(FQ.rank_frequencies(freq, 6), "place", "item")
    second = by_key(FQ.rank_frequencies(freq, 4), "place", "item")
    assert first == second
