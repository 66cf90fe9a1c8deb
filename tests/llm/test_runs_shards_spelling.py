"""Periodic runs, reproducible shards and spelling neighbours against brute force.

All texts here are made up for the tests; some are odd on purpose.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from placelens.llm.periodic_runs import find_runs
from placelens.llm.shuffle import longest_walk, permuted, shuffle_into_shards, write_shards
from placelens.llm.spelling import TRIE_LETTERS, follow_forms, neighbours, spelling_variants


def plain_runs(words, least):
    """Every stretch in which words one period apart agree, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(least, 2 * period) and end > at:
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted([(start, length, period) for (start, length), period in found.items()], key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "no no " * 3, "ab " * 50_000, "é\x0bÉ " * 9 + "x"]
    for _ in range(300):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 60))]
        period = rng.randint(1, len(words))
        texts.append("  ".join(words[i % period] if rng.random() < 0.98 else "z" for i in range(len(words))))
    # Repeated rows, a null id, and columns named like those of the result.
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(0, None, "x", 0), (None, "a " * 12, "x", 0)]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        words = ("a " * 12 if row.doc_id is None else texts[row.doc_id] or "").replace("\x0b", " ").split()
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 101, 1000])
def test_permutation_is_one_to_one_and_can_be_undone(spark, size):
    walk = longest_walk(spark, size, "key")
    place = permuted(F.col("id"), size, "key", walk)
    rows = spark.range(size).select("id", place.alias("place"), permuted(place, size, "key", walk, undo=True).alias("back")).collect()
    assert sorted(r.place for r in rows) == list(range(size)) and all(r.back == r.id for r in rows)


def test_shards_are_even_and_do_not_depend_on_storage(spark, tmp_path):
    rows = [(i % 50 if i % 3 else None, f"text {i % 7}", i, -1) for i in range(500)] + [(1, "same", 0, 0)] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, number long, slot int")
    shard = lambda frame: shuffle_into_shards(frame, 7, ["doc_id"], "key")
    first, second = (sorted(map(tuple, shard(d).collect()), key=repr) for d in (docs.repartition(2), docs.orderBy(F.desc("number"))))
    assert first == second and len(first) == 800
    slots = {}
    for *_, number, slot in first:
        slots.setdefault(number, []).append(slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {114, 115}
    assert shard(docs.limit(0)).count() == 0

    write_shards(shard(docs), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=3").count() == len(slots[3])


def one_edit(word, letters):
    near = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for c in ["", *letters]}
    return near - {word}


def test_neighbours_match_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    for length in (TRIE_LETTERS - 1, TRIE_LETTERS, TRIE_LETTERS + 1, 1000):
        long = "".join(rng.choice("xyz") for _ in range(length))
        words |= {long, long[1:], long[:-1], long + "q", "q" + long, long[:length // 2] + "q" + long[length // 2:]}
    got = [tuple(r) for r in neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in one_edit(a, "abéxyzq") if b in words}


def test_forms_lead_to_the_most_common_spelling(spark):
    counts = {"separate": 40, "seperate": 12, "seperrate": 6, "seprate": 3, "colour": 8, "color": 8, "rare": 90, "École": 3, "école": 7}
    text = " ".join(f"{w.upper() if w.isascii() else w}-" * n for w, n in counts.items())
    # Columns named like those of the result, a null text and an empty one.
    docs = spark.createDataFrame([(1, text, 5, "x"), (2, None, 5, "x"), (3, "", 5, "x"), (4, "twice", 5, "x"), (4, "twice", 5, "x")],
                                 "doc_id long, text string, n int, word string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert got == {
        "separate": (40, 2, None, None, "separate"), "seperate": (12, 3, "separate", 40, "separate"),
        "seperrate": (6, 1, "seperate", 12, "separate"), "seprate": (3, 2, "separate", 40, "separate"),
        "colour": (8, 1, None, None, "colour"), "color": (8, 1, None, None, "color"),
        "École": (3, 1, "école", 7, "école"), "école": (7, 1, None, None, "école")}
    assert spelling_variants(docs.limit(0)).count() == 0


def test_long_chains_of_forms_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(37)], "word string, form string")
    assert {r.root for r in follow_forms(forms).collect()} == {"w37"}
