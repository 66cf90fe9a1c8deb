"""Benchmark passages in documents, found by greedy string tiling.

An item's passage may stand in a document in one piece or with its parts
reordered.  Runs of a few shared words are the seeds, and an item is compared
only if seeds could cover enough of it.  The longest common run of words not
yet used is then marked in both, again and again, until none of the least
length is left; running Karp-Rabin hashes find it.  The share of the item's
words under such tiles is its coverage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import PUNCTUATION, HashTable, Words, batch_words, windows

MIN_RUN = 5
MIN_COVERAGE = 0.6
#: Benchmark texts held by a task at once; larger benchmarks take one pass per block.
BLOCK_BYTES = 32_000_000
#: Seeds at more places of the benchmark than this don't name an item that also needs others.
COMMON_SEED = 20
RESULT = "doc_id long, item_id long, coverage double, tiles int"
_BASE = 0x9E3779B97F4A7C15 | 1


class RunningHash:
    """Karp-Rabin hashes of all runs of any length, from one running sum over the words."""

    def __init__(self, words: np.ndarray):
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(words), base, np.uint64)))
        self._sums = np.append(np.uint64(0), np.cumsum(words * powers(_BASE)[:-1]))
        self._shifts = powers(pow(_BASE, -1, 2 ** 64))
        self.used = np.zeros(len(words), bool)

    def free_runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``n`` words of which none is used."""
        used = np.append(0, np.cumsum(self.used))
        starts = np.flatnonzero(used[n:] == used[:len(used) - n])
        return starts, (self._sums[starts + n] - self._sums[starts]) * self._shifts[starts]


def tile(item: np.ndarray, doc: np.ndarray, min_run: int = MIN_RUN, breaks: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word arrays: (start in item, start in doc, length), longest first.

    Of equally long runs, the first in the item and then in the document is
    taken first.  No tile holds a word of ``doc`` that is marked in ``breaks``.
    """
    a, b, tiles = RunningHash(item), RunningHash(doc), []
    if breaks is not None:
        b.used |= breaks
    longest = min(len(item), len(doc))
    while longest >= min_run:
        low, high = min_run - 1, longest  # a common run of n words holds one of n - 1
        while low < high:
            n = (low + high + 1) // 2
            if np.isin(a.free_runs(n)[1], b.free_runs(n)[1]).any():
                low = n
            else:
                high = n - 1
        if low < min_run:
            break
        (starts, hashes), (places, of_doc) = a.free_runs(low), b.free_runs(low)
        order = np.argsort(of_doc, kind="stable")
        places, of_doc = places[order], of_doc[order]
        firsts, ends = np.searchsorted(of_doc, hashes), np.searchsorted(of_doc, hashes, "right")
        upcoming: dict[int, int] = {}  # places before it are used up
        for i, first, end in zip(starts.tolist(), firsts.tolist(), ends.tolist()):
            if first == end or a.used[i] or a.used[i + low - 1]:
                continue
            k = upcoming.get(first, first)
            while k < end and (b.used[places[k]] or b.used[places[k] + low - 1]):
                k += 1
            upcoming[first] = k
            if k < end and (item[i:i + low] == doc[places[k]:places[k] + low]).all():
                a.used[i:i + low] = b.used[places[k]:places[k] + low] = True
                tiles.append((i, int(places[k]), low))
        longest = low - 1
    return tiles


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end, one range after the other."""
    n = ends - starts
    return np.repeat(ends - np.cumsum(n), n) + np.arange(n.sum())


def _covered(starts: np.ndarray, size: int) -> int:
    """Words under runs of ``size`` words with these ascending starts."""
    return int(np.minimum(np.diff(starts), size).sum()) + size if len(starts) else 0


class Benchmark:
    """The words of some benchmark items and an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str], min_run: int, min_coverage: float):
        self.ids, self.min_run, self.words, runs = ids, min_run, [], []
        for part in batch_words(pa.array(texts, pa.string()), PUNCTUATION):
            for a, b in zip(part.bounds[:-1], part.bounds[1:]):
                self.words.append(part.hashes[a:b])
                runs.append(windows(Words(0, part.hashes[a:b], np.array([0, b - a])), min_run).hashes)
        self.table = HashTable(np.concatenate(runs) if runs else np.empty(0, np.uint64))
        #: The number of the seed at every place of each item.
        self.seeds = [np.searchsorted(self.table.known, r) for r in runs]
        self.needs = [min_coverage * len(w) - 1e-9 for w in self.words]
        counts = np.bincount(np.concatenate(self.seeds), minlength=len(self.table.known)) if runs else np.empty(0, int)
        naming, items = [], []
        for k, seeds in enumerate(self.seeds):
            common = counts[seeds] > COMMON_SEED
            # Where common seeds can't cover enough by themselves, one of the others must occur too.
            named = seeds[~common] if _covered(np.flatnonzero(common), min_run) < self.needs[k] else seeds
            naming.append(np.unique(named))
            items.append(np.full(len(naming[-1]), k))
        naming, items = (np.concatenate(x) if x else np.empty(0, int) for x in (naming, items))
        order = np.argsort(naming, kind="stable")
        self._items, self._bounds = items[order], np.searchsorted(naming[order], np.arange(len(self.table.known) + 1))

    def leaks(self, doc: np.ndarray, at: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Item number, coverage and tiles of each item that may be in ``doc``, which has ``seeds`` at the places ``at``."""
        order = np.argsort(seeds, kind="stable")
        at, seeds = at[order], seeds[order]
        found = np.unique(seeds)
        for k in np.unique(self._items[_ranges(self._bounds[found], self._bounds[found + 1])]).tolist():
            shared = np.isin(self.seeds[k], found)
            if _covered(np.flatnonzero(shared), self.min_run) < self.needs[k]:
                continue  # tiles can't cover more than the seeds do
            own = np.unique(self.seeds[k][shared])
            starts = at[_ranges(np.searchsorted(seeds, own), np.searchsorted(seeds, own, "right"))]
            # Only the words under the item's seeds matter, however long the document is.
            places = np.unique(starts[:, None] + np.arange(self.min_run))
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            tiles = tile(self.words[k], np.insert(doc[places], gaps, np.uint64(0)), self.min_run,
                         np.insert(np.zeros(len(places), bool), gaps, True))
            covered = sum(n for _, _, n in tiles)
            if covered >= self.needs[k]:
                yield k, covered / len(self.words[k]), len(tiles)


def _leaks(batches: Iterator[pa.RecordBatch], benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for words in batch_words(batch.column("text"), PUNCTUATION):
            runs = windows(words, benchmark.min_run)
            at, seeds = benchmark.table.hits(runs.hashes)
            parts = np.searchsorted(at, runs.bounds)
            for t in np.flatnonzero(np.diff(parts)).tolist():
                here = slice(parts[t], parts[t + 1])
                doc = words.hashes[words.bounds[t]:words.bounds[t + 1]]
                for k, coverage, tiles in benchmark.leaks(doc, at[here] - runs.bounds[t], seeds[here]):
                    out.append((batch.column("doc_id")[words.first + t].as_py(), benchmark.ids[k], coverage, tiles))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                                         ["doc_id", "item_id", "coverage", "tiles"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_run: int = MIN_RUN,
                    min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item with the coverage and number of tiles.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  The benchmark goes to the tasks in blocks of about ``block_bytes``,
    and the documents are read once per block.  Null and empty texts match
    nothing; nor do items of fewer than ``min_run`` words.  Repeated documents
    give repeated rows, repeated items don't.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    found = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast(Benchmark([r[0] for r in rows], [r[1] for r in rows], min_run, min_coverage))
        found.append(docs.select("doc_id", "text").mapInArrow(
            lambda batches, block=block: _leaks(batches, block.value), RESULT))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
