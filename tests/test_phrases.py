"""Recurring phrases against a plain count of all runs of words; the posts are made up for the tests."""

from __future__ import annotations

import random

from placelens.operators import phrases
from placelens.operators.phrases import recurring_phrases

STOPS = ["the", "of", "big apple pie recipe", " It's "]


def plain(posts, least):
    having = {}
    for id, place, text in posts:
        for chunk in (text or "").lower().replace("'", "").split("."):
            words = chunk.split()
            for i in range(len(words)):
                for j in range(i + 2, len(words) + 1):
                    if id is not None and not {words[i], words[j - 1]} & {"the", "of", "its"}:
                        having.setdefault(tuple(words[i:j]), []).append((id, place))
    count = {p: len({i for i, _ in rows}) for p, rows in having.items() if " ".join(p) != "big apple pie recipe"}
    count = {p: n for p, n in count.items() if n >= least}
    inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
    return {(" ".join(p), len(p), n, len({place for _, place in having[p]})) for p, n in count.items()
            if not any(m == n and inside(p, q) for q, m in count.items())}


def found(spark, posts, least=3):
    stops = spark.createDataFrame([(s,) for s in STOPS], "term string")
    rows = recurring_phrases(spark.createDataFrame(posts, "id long, place string, text string"), stops, least).collect()
    return {tuple(r) for r in rows}, len(rows)


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(2)
    posts = [(rng.randint(1, 60), rng.choice("AB"), " ".join(rng.choice(["the", "of", "a", "b", "c", "It's", "a.", "."]) for _ in range(rng.randint(0, 14))))
             for _ in range(90)]
    posts += [(None, "A", "a b c")] * 3 + [(i, "A", None) for i in range(3)] + [(i, "C", "Big apple pie recipe") for i in range(100, 104)]
    posts += [(i, "A", "x of the y the a b " * 2) for i in range(200, 203)]
    want = plain(posts, 3)
    assert found(spark, posts) == (want, len(want)) and len(want) > 15


def test_copies_of_a_post_do_not_recur(spark):
    assert found(spark, [(1, "A", "good morning riverside")] * 5 + [(2, "A", "good morning")]) == (set(), 0)
    assert found(spark, []) == (set(), 0)


def test_long_phrases_and_their_parts(spark):
    words = [f"w{i}" for i in range(24)]
    posts = [(i, "AB"[i % 2], " ".join(words)) for i in range(3)] + [(i, "C", " ".join(words[5:16] + words[5:9])) for i in range(3, 5)]
    want = plain(posts, 3)
    assert found(spark, posts) == (want, len(want)) and {n for _, n, _, _ in want} == {11, 24}


def test_one_shuffle_counts_phrases_of_many_lengths(spark):
    lines = spark.createDataFrame([(1, 1, "a b c d e f")], "id long, place long, chunks string")
    beginnings = phrases._beginnings(lines, 2, 8, 2).repartition("key")
    plan = phrases._count_phrases(beginnings, 2, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # by post, then by first words
