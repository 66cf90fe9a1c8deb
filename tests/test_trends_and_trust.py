"""Bursts, weekly authors and intervals of means against exhaustive or exact counts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.operators.authors import active_authors, add_author_days, authors_between
from placelens.operators.bursts import burst_runs, hashtag_bursts
from placelens.operators.intervals import metric_intervals
from placelens.operators.metrics import METRIC_COLUMNS, place_metrics
from placelens.operators.posts import us_posts
from placelens.sources.store import TableStore
from placelens.sources.tables import read_posts_table

from .conftest import tables_dir


def cheapest(gain, price):
    """The best of all ways to mark days as bursts."""
    def cost(states):
        starts = sum(s and not before for s, before in zip(states, (False, *states)))
        return round(price * starts - sum(g for g, s in zip(gain, states) if s), 9), sum(states)
    return min(itertools.product([False, True], repeat=len(gain)), key=cost)


def test_burst_days_are_the_cheapest_states(spark):
    rng = np.random.default_rng(6)
    gains = np.round(rng.normal(0, 2, (150, 9)), 1).tolist() + [[2.0]]
    rows = spark.createDataFrame([(g,) for g in gains], "gain array<double>").select("gain", burst_runs(F.col("gain"), F.lit(1.5)).alias("runs")).collect()
    assert len(rows) == len(gains)
    for row in rows:
        assert tuple(any(r.first <= day <= r.last for r in row.runs) for day in range(len(row.gain))) == cheapest(row.gain, 1.5)


def test_bursts_of_tags(spark):
    # Made-up posts over eight days: #fair is used daily and a lot on two days in a row, #rare only once, #all in every post.
    rows = [(f"#all #fair{' #rare' if day == i == 1 else ''}" if i < (12 if day in (4, 5) else 1) else "#all", dt.datetime(2026, 3, day, 12))
            for day in range(1, 9) for i in range(20)] + [("#fair", None), (None, dt.datetime(2026, 3, 1))]
    got = hashtag_bursts(spark.createDataFrame(rows, "text string, created_at timestamp")).collect()
    assert [(r.item, r.start_day, r.end_day, r.posts) for r in got] == [("fair", dt.date(2026, 3, 4), dt.date(2026, 3, 5), 24)]
    share = 30 / 161
    assert got[0].strength == pytest.approx(24 * math.log(3) + 16 * math.log((1 - 3 * share) / (1 - share))) and got[0].strength >= math.log(8)
    assert hashtag_bursts(spark.createDataFrame([], "text string, created_at timestamp")).count() == 0


def test_weekly_authors(spark, tmp_path):
    posts = us_posts(read_posts_table(spark, tables_dir("sf0.01")), ["created_at", "user.id AS user_id"]).select("place", "created_at", "user_id")
    # The summaries come from two loads, as when posts come in late.
    store = TableStore(spark, str(tmp_path))
    add_author_days(posts.where("user_id % 2 = 0 or user_id is null"), store, "first")
    add_author_days(posts.where("user_id % 2 = 1"), store, "second")
    summaries = add_author_days(posts, store, "second")
    written, who = defaultdict(int), defaultdict(set)
    for r in posts.where("created_at is not null").selectExpr("place", "date(created_at) as day", "user_id").collect():
        written[r.place, r.day] += 1
        who[r.place, r.day] |= {r.user_id} - {None}
    last = max(day for _, day in written)
    week = lambda day: [day - dt.timedelta(k) for k in range(7)]
    want = {(place, day + dt.timedelta(k)) for place, day in written for k in range(7) if day + dt.timedelta(k) <= last}
    got = {(r.place, r.day): r for r in active_authors(summaries).collect()}
    assert set(got) == want
    for (place, day), r in got.items():
        exact = len(set().union(*(who.get((place, d), set()) for d in week(day))))
        assert r.posts == sum(written.get((place, d), 0) for d in week(day)) and abs(r.authors - exact) <= 0.05 * exact + 1
    some = authors_between(summaries, last - dt.timedelta(2), last).collect()
    assert sum(r.posts for r in some) == sum(n for (_, day), n in written.items() if day >= last - dt.timedelta(2))


def test_intervals_match_resampled_authors(spark):
    posts = us_posts(read_posts_table(spark, tables_dir("sf0.01")), ["user.id AS user_id"])
    got = metric_intervals(posts).collect()
    assert {(r.place, r.metric): r["mean"] for r in got} == {
        (r.place, m): r[m] for r in place_metrics(posts).collect() for m in METRIC_COLUMNS if r[m] is not None}
    assert all(r.low <= r["mean"] <= r.high and (r.authors > 1 or r.low == r.high) for r in got)

    authors = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for k, r in enumerate(posts.where("followers_count is not null").select("place", "user_id", "followers_count").collect()):
        entry = authors[r.place][k + 0.5 if r.user_id is None else r.user_id]
        entry[0] += r.followers_count
        entry[1] += 1
    rng, close = np.random.default_rng(1), []
    for r in got:
        if r.metric == "avg_followers":
            values = np.array(list(authors[r.place].values()))
            assert (r.posts, r.authors) == (values[:, 1].sum(), len(values))
            if len(values) >= 20:
                drawn = rng.multinomial(len(values), np.full(len(values), 1 / len(values)), 4000) @ values
                means = drawn[:, 0] / drawn[:, 1]
                close += (np.abs(np.percentile(means, [2.5, 97.5]) - [r.low, r.high]) <= means.std() / 2).tolist()
    assert len(close) > 20 and np.mean(close) >= 0.95


def test_intervals_hold_the_true_mean(spark):
    # Made-up places whose true mean is 10; authors differ, and each posts several times.
    rng = random.Random(8)
    rows = []
    for place in range(300):
        for author in range(40):
            level = rng.gauss(10, 4)
            rows += [(f"P{place}", author + 40 * place, int(1000 * rng.gauss(level, 1))) for _ in range(rng.randint(1, 4))]
    posts = spark.createDataFrame(rows, "place string, user_id long, followers_count long").selectExpr("*", "'Hi.' as text", "0L as statuses_count")
    found = [r.low <= 10_000 <= r.high for r in metric_intervals(posts).where("metric = 'avg_followers'").collect()]
    assert 0.88 <= np.mean(found) <= 0.99
