"""Benchmark tiling against a plain greedy string tiling.  All texts are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest

from placelens.llm.tiling import benchmark_leaks, tile


def plain_tiling(item, doc, min_run):
    """Mark the longest common run of unused words, the first one of equals, until none is left."""
    used_a, used_b, tiles = set(), set(), []
    while True:
        best = (min_run - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < min_run:
            return tiles
        tiles.append((i, j, n))
        used_a |= set(range(i, i + n))
        used_b |= set(range(j, j + n))


@pytest.mark.parametrize("seed", range(40))
def test_tiles_equal_a_plain_tiling(seed):
    rng = np.random.default_rng(seed)
    item, doc = (rng.integers(1, 4, rng.integers(0, 30)).astype(np.uint64) for _ in range(2))
    assert tile(item, doc, 3) == plain_tiling(item.tolist(), doc.tolist(), 3)


def test_documents_equal_a_plain_tiling(spark):
    rng = np.random.default_rng(7)
    text = lambda words: " ".join(f"w{w}" for w in words)
    opening = list(range(12))  # 40 items begin alike
    items = {k: [*opening, *rng.integers(12, 40, 12).tolist()] for k in range(40)} | {90: [5] * 30, 91: [1, 2]}
    docs = {0: opening, 1: [5] * 45, 2: [], 3: [*items[3][14:], 99, *items[3][:14]], 4: [*items[4][12:], *items[7][12:]],
            5: [*items[5][:10], 77, *items[5][10:20]], 6: [*range(100, 30_000), *items[9], *range(50_000, 90_000), *items[9][:9]]}
    expected = set()
    for d, doc in docs.items():
        near = [w for w in doc if w < 100]  # no item has the other words
        for k, item in items.items():
            tiles = plain_tiling(item, near if d != 6 else [*items[9], 99, *items[9][:9]], 5)
            if (covered := sum(n for _, _, n in tiles)) >= 0.6 * len(item):
                expected.add((d, k, round(covered / len(item), 9), len(tiles)))
    rows = [(d, text(w), "x") for d, w in docs.items()] + [(8, None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, text(w)) for k, w in items.items()], "item_id long, text string")
    found = benchmark_leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.coverage, 9), r.tiles) for r in found} == expected and len(found) == len(expected) > 3
    assert benchmark_leaks(frame.limit(0), benchmark).count() == benchmark_leaks(frame, benchmark.limit(0)).count() == 0


def test_repeated_words_take_no_square_time():
    start = time.monotonic()
    same = np.full(10_000, 7, np.uint64)
    assert tile(same, np.full(30_000, 7, np.uint64)) == [(0, 0, 10_000)]
    assert sum(n for _, _, n in tile(same, np.append(same[:4_000], [1, *same[:5_000]]).astype(np.uint64))) == 9_000
    assert time.monotonic() - start < 10
