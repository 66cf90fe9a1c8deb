"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is found as a maximal pair: two places from which the same words follow,
but neither the words before them nor those after the match are equal.  Where
the places are no further apart than the match is long, the text between them
repeats, and the pair spans the whole run.  All maximal pairs come out of one
walk, from the longest matches to the shortest, over the tree of intervals of
equal beginnings among the sorted suffixes.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placelens.llm.word_arrays import not_white_space, word_arrays

MIN_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_repeats(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` symbols occur again, in suffix order, and what each shares with the one after it.

    Suffixes are sorted by 1, 2, 4, ... symbols.  Those that are alone with
    their beginning keep their rank and aren't sorted again.
    """
    n = len(symbols)
    keys, places, depth, levels, found = symbols.astype(np.int64), np.arange(n), 0, [], np.arange(0)
    rank = np.full(n + 1, -1)
    while len(places):
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        groups, new = rank[places] if depth else np.zeros(n, np.int64), np.append(True, keys[1:] != keys[:-1])
        at = np.arange(len(places))
        group_at = np.maximum.accumulate(np.where(np.append(True, groups[1:] != groups[:-1]), at, 0))
        rank = rank.copy()
        rank[places] = groups + np.maximum.accumulate(np.where(new, at, 0)) - group_at
        levels.append(rank.astype(np.int32))
        places = places[~(new & np.append(new[1:], True))]
        depth = depth * 2 or 1
        if depth <= least:
            found = places
        keys = rank[places] * (n + 1) + rank[places + depth] + 1 if len(places) else keys[:0]
    found = found[np.argsort(rank[found])]
    left, right = found[:-1], found[1:]
    shared = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][left + shared] == levels[k][right + shared]) * 2 ** k
    return found, np.append(shared, 0)[:len(found)]


def maximal_pairs(symbols: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(place, distance, length)`` of maximal pairs of ``least`` or more symbols that are at most their length apart.

    Every node of the tree keeps its places in order, each with the class of
    the symbol to its left.  Where two nodes join, places of the smaller one
    are paired with the nearest on either side in the other: a repeat over a
    shorter distance would make a further one a repeat of it.  Two places of
    the same class could be extended to the left, so they are no pair.
    """
    left = np.append(-1, symbols[:-1]).tolist()
    places, shared = sorted_repeats(symbols, least)
    waiting: list[tuple[list[int], int]] = []
    for place, link in zip(places.tolist(), shared.tolist()):
        node = [place]
        while waiting and waiting[-1][1] >= max(link, least):
            other, length = waiting.pop()
            if len(other) < len(node):
                other, node = node, other
            for i in node:
                k = bisect(other, i)
                for j in other[max(k - 1, 0):k + 1]:
                    if abs(i - j) <= length and left[i] != left[j]:
                        yield min(i, j), abs(i - j), length
            for i in node:
                other.insert(bisect(other, i), i)
            node = other
        if link >= least:
            waiting.append((node, link))


def runs_of(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run, a row each, by start and then period."""
    pairs = np.array(list(maximal_pairs(symbols, (min_words + 1) // 2)), np.int64).reshape(-1, 3)
    runs = np.column_stack([pairs[:, 0], pairs[:, 1] + pairs[:, 2], pairs[:, 1]])
    runs = runs[runs[:, 1] >= min_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run of period q is also found with periods 2q, 3q, ...
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, bounds in word_arrays(batch.column("text"), not_white_space):
            texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            codes = words.dictionary_encode()
            # Equal words of different texts are different symbols, so no run crosses over.
            runs = runs_of(codes.indices.to_numpy(zero_copy_only=False) + texts * (len(codes.dictionary) + 1), min_words)
            start, length, period = runs.T
            again = np.zeros(len(words) + 1, np.int64)
            np.add.at(again, start + period, 1)
            np.add.at(again, start + length, -1)
            kept = np.cumsum(again)[:-1] == 0
            kept_bounds = np.append(0, np.cumsum(kept))[bounds]
            rows = pa.StructArray.from_arrays([pa.array(start - bounds[texts[start]]), pa.array(length), pa.array(period)], fields=list(_RUN))
            lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:first + len(bounds) - 1], pa.array(np.diff(bounds)),
                 lists(np.searchsorted(start, bounds), rows),
                 pc.binary_join(lists(kept_bounds, words.filter(pa.array(kept))), " ")],
                ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document with its periodic ``runs`` and its text without the repetitions.

    A run is a stretch of at least ``min_words`` words that repeats its first
    ``period`` words at least twice and can't be extended.  Words are what
    stands between ASCII white space, and ``start`` counts them from 0.
    ``collapsed`` joins by single spaces the words that no run repeats.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows each give a row, also with a null ``doc_id``.  Further
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.mapInArrow(lambda batches: _runs_of_texts(batches, min_words), schema)
