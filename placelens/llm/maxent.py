"""A hashed maximum-entropy language model with class-factored softmax.

A word belongs to a class, by its last letters, and to a subclass of it, by
its hash; this holds for unseen words too.  The probability of a word after
its context is that of the class, times that of the subclass within the class,
times the word's smoothed share of all words counted there.  The first two are
softmax functions of hashed features: the previous word, and for the class
also the one before it (a skip).  Their weights are trained by
gradient steps in many tasks at once, whose results are averaged each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import WHITE_SPACE, HashTable, Words, batch_words, mix
from placelens.session import new_work_dir

CLASSES = SUBCLASSES = 32
ROWS = 2 ** 14  #: hashed features of each of the two softmax functions
ROUNDS = 3
RATE = 0.6
STEP_TOKENS = 2048
LONGEST_STEP = 1.0  #: along a row's mean gradient; steps a few times as long would overshoot
#: The most common words, looked up within the scoring tasks; all others are joined.
COMMON_WORDS = 2 ** 18
#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 1_000_000
BLOCK_ROWS = 1024
MERGED_TASKS = 64
END = np.uint64(0x5EED)  #: stands for the end of a text
LOG10 = np.log(10)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, cells (class and subclass in one number) and text starts, with an end after each text."""
    bounds = words.bounds + np.arange(len(words.bounds))
    at = np.arange(len(words.hashes)) + words.texts()
    hashes = np.full(bounds[-1], END, np.uint64)
    endings = np.zeros(bounds[-1], np.uint64)
    hashes[at], endings[at] = words.hashes, words.endings
    cells = (mix(endings) % np.uint64(CLASSES)) * np.uint64(SUBCLASSES) + (hashes >> np.uint64(40)) % np.uint64(SUBCLASSES)
    return hashes, cells.astype(np.int64), bounds


def _features(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Feature hashes of every token's context: the previous word, and the one before it."""
    one, two = np.zeros_like(hashes), np.zeros_like(hashes)
    one[1:], two[2:] = hashes[:-1], hashes[:-2]
    firsts = bounds[:-1]
    one[firsts] = two[firsts] = 0
    two[firsts[firsts + 1 < len(hashes)] + 1] = 0
    return np.stack([mix(one + np.uint64(1)), mix(two + np.uint64(3))], axis=1)


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, how many tokens share each, and the sums of their values."""
    order = np.argsort(rows.astype(np.int16), kind="stable")  # a radix sort; rows are below 2**14
    ordered = rows[order]
    firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[firsts], np.diff(np.append(firsts, len(rows))), np.add.reduceat(values[order], firsts, axis=0)


class Model:
    """Weights of both softmax functions: ``weights[0]`` for classes, ``weights[1]`` for subclasses."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((2, ROWS, CLASSES), np.float32) if weights is None else weights.copy()
        self.seen = np.zeros((2, ROWS), np.float32)  #: tokens learned from, by row

    @staticmethod
    def _rows(features: np.ndarray, classes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Weight rows of each token in both functions; the last ones don't depend on the context."""
        shift, classes = np.uint64(50), classes.astype(np.uint64) + np.uint64(1)
        within = mix(features[:, 0] ^ classes * np.uint64(0x9E3779B97F4A7C15))
        return ([features[:, 0] >> shift, features[:, 1] >> shift, np.zeros_like(classes)], [within >> shift, mix(classes) >> shift])

    def log_probabilities(self, features: np.ndarray, cells: np.ndarray, learn: bool = False) -> np.ndarray:
        """Natural logarithm of each token's cell probability; with ``learn``, take a gradient step for them.

        Each row moves by the gradients of all tokens that share it, and less
        for a token the more of them it has seen.
        """
        total, every = np.zeros(len(cells), np.float32), np.arange(len(cells))
        classes = cells // SUBCLASSES
        for weights, seen, rows, target in zip(self.weights, self.seen, self._rows(features, classes), (classes, cells % SUBCLASSES)):
            scores = weights[rows[0]]
            for row in rows[1:]:
                scores += weights[row]
            scores -= scores.max(axis=1, keepdims=True)
            at_target = scores[every, target]
            np.exp(scores, out=scores)
            sums = scores.sum(axis=1)
            total += at_target - np.log(sums)
            if learn:
                scores /= sums[:, None]
                scores[every, target] -= 1
                for row in rows:
                    shared, counts, gradients = _row_sums(row, scores)
                    seen[shared] += counts
                    rates = np.minimum(RATE / np.sqrt(seen[shared]), LONGEST_STEP / counts)
                    weights[shared] -= gradients * rates.astype(np.float32)[:, None]
        return total


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, cells, counts = (np.concatenate(c) for c in zip(*held))
        distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
        return distinct, cells[first], np.bincount(place, counts).astype(np.int64)

    def table() -> pa.RecordBatch:
        words, cells, counts = merged()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(cells), pa.array(counts)], ["word", "cell", "n"])

    for batch in batches:
        for words in batch_words(batch.column("text"), WHITE_SPACE):
            hashes, cells, _ = _tokens(words)
            distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            held.append((distinct, cells[first], counts))
            size += len(distinct)
            if size > HELD_WORDS:
                held = [merged()]
                size = len(held[0][0])
                if size > HELD_WORDS // 2:
                    yield table()
                    held, size = [], 0
    if held:
        yield table()


def _train(batches: Iterator[pa.RecordBatch], start: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Take gradient steps over the texts; yields changed weights times the tokens that each row has seen."""
    model = Model(start)
    for batch in batches:
        for words in batch_words(batch.column("text"), WHITE_SPACE):
            hashes, cells, bounds = _tokens(words)
            features = _features(hashes, bounds)
            for a in range(0, len(cells), STEP_TOKENS):
                model.log_probabilities(features[a:a + STEP_TOKENS], cells[a:a + STEP_TOKENS], learn=True)
    if model.seen.any():
        seen = model.seen.reshape(-1)
        changes = (model.weights - start).reshape(len(seen), -1) * seen[:, None]
        blocks = range(0, len(seen), BLOCK_ROWS)
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([b // BLOCK_ROWS for b in blocks]), pa.array([task] * len(blocks)),
             pa.array([np.hstack([changes[b:b + BLOCK_ROWS], seen[b:b + BLOCK_ROWS, None]]).tobytes() for b in blocks])],
            ["block", "task", "sums"])


def _add(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(r.as_py(), np.float32) for r in rows.column("sums"))
    return pa.table({"block": rows.column("block").slice(0, 1), "task": pa.array([rows.column("task")[0].as_py() // MERGED_TASKS]),
                     "sums": pa.array([total.astype(np.float32).tobytes()])})


def train(docs: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights learned from every text of ``docs`` once, in rounds over separate shares of them."""
    weights = Model().weights
    spark = docs.sparkSession
    for k in range(rounds):
        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k).select("text")
        start = spark.sparkContext.broadcast(weights)
        sums = share.mapInArrow(lambda batches, start=start: _train(batches, start.value), "block long, task long, sums binary")
        tasks = share.rdd.getNumPartitions()
        while True:  # a tree of sums, so that no task adds up more than a few
            sums = sums.groupBy("block", F.floor(F.col("task") / MERGED_TASKS).alias("group")).applyInArrow(
                _add, "block long, task long, sums binary")
            tasks = -(-tasks // MERGED_TASKS)
            if tasks <= 1:
                break
        flat = weights.reshape(-1, CLASSES).copy()
        for row in sums.collect():  # one row per block of the weights
            block = np.frombuffer(row.sums, np.float32).reshape(BLOCK_ROWS, -1)
            flat[row.block * BLOCK_ROWS:(row.block + 1) * BLOCK_ROWS] += block[:, :-1] / np.maximum(block[:, -1:], 1)
        weights = flat.reshape(weights.shape)
    return weights


class Scorer:
    """What the scoring tasks need: the model, the words counted per cell, and the common words' counts."""

    def __init__(self, weights: np.ndarray, cell_sizes: np.ndarray, words: np.ndarray, counts: np.ndarray):
        self.model, self.log_cell_sizes = Model(weights), np.log10(cell_sizes)
        self.common = HashTable(words, bits=22)
        self.log_counts = np.log10(counts[np.argsort(words)] + 1.0)


def _score(batches: Iterator[pa.RecordBatch], scorer: Scorer) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for words in batch_words(batch.column("text"), WHITE_SPACE):
            hashes, cells, bounds = _tokens(words)
            features = _features(hashes, bounds)
            logs = np.concatenate([scorer.model.log_probabilities(features[a:a + STEP_TOKENS], cells[a:a + STEP_TOKENS])
                                   for a in range(0, len(cells), STEP_TOKENS)]) / LOG10 - scorer.log_cell_sizes[cells]
            places, number = scorer.common.hits(hashes)
            log_counts, rare = np.zeros(len(hashes)), np.ones(len(hashes), bool)
            log_counts[places], rare[places] = scorer.log_counts[number], False
            total = lambda x: np.add.reduceat(x, bounds[:-1])
            n, n_rare = np.diff(bounds), total(rare.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(n))), batch.column("doc_id").slice(words.first, len(n)), pa.array(n), pa.array(n - n_rare),
                 pa.array(total(log_counts)), pa.array(total(logs.astype(np.float64))),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), pa.array(hashes[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_common", "log_counts", "context_score", "rare"])
            row += len(n)


def _common_words(counted: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """Words counted often enough that there are at most ``most`` of them."""
    size = F.floor(F.log2("n") * 16).alias("size")
    least, words = None, 0
    for row in counted.groupBy(size).count().orderBy(F.desc("size")).collect():  # under a thousand sizes
        words += row["count"]
        if words > most:
            break
        least = row["size"]
    return counted.where(F.lit(False) if least is None else F.floor(F.log2("n") * 16) >= least).select("word", "n")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of the texts that aren't ``held_out``.

    ``score`` is the log10 probability under the model, ``base_score`` that by
    smoothed word counts alone.  Words stand between ASCII white space, A-Z in
    lower case, and an end follows each text; null and empty texts are the
    end alone.  ``n_known`` counts the tokens that occur in training texts and
    ``train_tokens`` all of those.  ``held_out`` may use the columns of
    ``docs``; where it is null, the text is trained on.  Each input row gives
    one row.  Without training texts, all words count as unseen.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "maxent")
    held_out = F.coalesce(held_out, F.lit(False))
    training = docs.where(~held_out).select("doc_id", "text")

    training.select("text").mapInArrow(_count, "word long, cell long, n long").groupBy("word", "cell").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    cell_sizes = np.ones(CLASSES * SUBCLASSES)
    n = distinct = 0
    for cell in counted.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():  # one row per cell
        cell_sizes[cell.cell] += cell.n + cell.words
        n, distinct = n + cell.n, distinct + cell.words
    common = _common_words(counted).toPandas()
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    scorer = spark.sparkContext.broadcast(Scorer(train(training), cell_sizes, words, common["n"].to_numpy(np.float64)))

    docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, scorer.value), "row long, doc_id long, n_tokens long, n_common long, log_counts double, "
                                                       "context_score double, rare array<long>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = (scores.select("row", F.explode("rare").alias("word")).join(counted, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts")))
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return (scores.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                    (log_counts - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
                    (log_counts + F.col("context_score")).alias("score")))
