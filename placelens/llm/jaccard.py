"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with equal shingle sets are one class from the start.  A class can
only have a partner if most of its shingles occur elsewhere, which a count over
the first quarter of every set, and then over the sets left, decides without
comparing pairs.  What remains falls into clusters that share a rare shingle.
Within a cluster, a T-occurrence search finds the sets that share enough
shingles with a query: it merges the short inverted lists and looks the
candidates up in the long ones (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.llm.graph import components
from placelens.llm.skew import look_up
from placelens.llm.words import WHITE_SPACE, batch_words, windows
from placelens.session import new_work_dir

SHINGLE_WORDS = 5
#: Two sets are near-duplicates if 100 times their overlap is at least this many times their union.
MIN_PERCENT = 80
#: Shingles in one part of a cluster's index, or in one part of its queries.
PART_SHINGLES = 60_000


def _least_overlap(n):
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return -(-MIN_PERCENT * n // 100)


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, sorted distinct shingles, bounds and set keys, for a slice of the texts at a time."""
    for words in batch_words(texts, WHITE_SPACE):
        shingles = windows(words, SHINGLE_WORDS, short=True)
        text = shingles.texts()
        order = np.lexsort((shingles.hashes, text))
        hashes, text = shingles.hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        bounds = np.searchsorted(text, np.arange(len(words.bounds)))
        sums = np.append(np.uint64(0), np.cumsum(hashes * (hashes >> np.uint64(7) | np.uint64(1))))
        keys = sums[bounds[1:]] - sums[bounds[:-1]]
        yield words.first, hashes, bounds, keys


def _take(hashes: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """The first ``counts[i]`` hashes of each set as a list array."""
    ranks = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    kept = hashes[ranks < np.repeat(counts, np.diff(bounds))]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(kept.view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds, keys in _sets(batch.column("text")):
            n = np.diff(bounds)
            # By the size of the prefix, partners share over 5 % of the set within it.
            prefix = np.minimum(n, n - _least_overlap(n) + 1 + n // 20)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:first + len(n)], batch.column("text_hash")[first:first + len(n)], pa.array(n),
                 pa.array(keys.view(np.int64)), _take(hashes, bounds, prefix)],
                ["doc_id", "text_hash", "n_shingles", "set_key", "prefix"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, bounds, keys in _sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), _take(hashes, bounds, np.diff(bounds))], ["set_key", "shingles"])


class Index:
    """Inverted lists over shingle sets, searched by DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets) if sets else np.empty(0, np.int64)
        order = np.lexsort((owners, shingles))
        self.owners = owners[order]
        self.shingles, starts = np.unique(shingles[order], return_index=True)
        self.starts = np.append(starts, len(shingles))

    def partners(self, query: np.ndarray) -> np.ndarray:
        """Numbers of the sets that are near-duplicates of ``query``, itself included if it is indexed."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        need = _least_overlap(len(query))
        if len(at) < need:
            return np.empty(0, int)
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        # The longest lists are only probed; a partner must reach the rest of the overlap in the others.
        n_long = int(need / (0.01 * np.log2(lengths.max() + 1) + 1))
        n_long = min(n_long, need - 1)
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        merged = np.concatenate([self.owners[self.starts[k]:self.starts[k + 1]] for k in short])
        found, shared = np.unique(merged, return_counts=True)
        keep = shared >= need - n_long
        found, shared = found[keep], shared[keep]
        for k in long:
            if not len(found):
                break
            owners = self.owners[self.starts[k]:self.starts[k + 1]]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            shared = shared + (owners[place] == found)
        union = self.sizes[found] + len(query) - shared
        return found[100 * shared >= MIN_PERCENT * union]


def _parts(shingles: Column) -> Column:
    """The number of parts for so many shingles."""
    return F.ceil(shingles / PART_SHINGLES).cast("int")


def _search_cell(rows: pa.Table) -> pa.Table:
    """Links between the queries and the indexed sets of one cell.

    Of all sets that are linked within the cell, directly or not, each gets
    one row with the first query among them.
    """
    queries = rows.column("is_query").to_numpy()
    order = np.argsort(~queries, kind="stable")  # queries first
    keys, n_queries = rows.column("set_key").to_numpy()[order], int(queries.sum())
    lists = rows.column("shingles").combine_chunks()
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    sets = [values[offsets[i]:offsets[i + 1]] for i in order]
    group = np.arange(len(sets))
    if n_queries and n_queries < len(sets):
        index = Index(sets[n_queries:])
        for q in range(n_queries):
            joined = np.unique(group[np.append(n_queries + index.partners(sets[q]), q)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    linked = group != np.arange(len(sets))
    return pa.table({"a": keys[group[linked]], "b": keys[linked]})


def _search(indexed: DataFrame, queries: DataFrame) -> DataFrame:
    """Near-duplicate links (``a`` a query, ``b`` indexed) between sets of the same cluster.

    Both sides are cut into parts of bounded size, and each pair of parts
    within a cluster is one cell, however large the cluster is.  Every set has
    the numbers of parts of its cluster: ``rows`` of indexed sets, ``columns`` of queries.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("set_key"), F.col(n)).cast("int")
    cells = (indexed.select("*", own("rows").alias("row"), F.lit(False).alias("is_query")).withColumn("column", every("columns"))
             .unionByName(queries.select("*", own("columns").alias("column"), F.lit(True).alias("is_query")).withColumn("row", every("rows"))))
    return (cells.select("cluster", "row", "column", "set_key", "shingles", "is_query")
            .groupBy("cluster", "row", "column").applyInArrow(_search_cell, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A text's set holds its distinct runs of five words (white space between
    them, A-Z in lower case), or all its words if it has fewer.  Documents
    whose sets have a Jaccard similarity of 0.8 or more are linked, and
    ``component_id`` is the least ``doc_id`` that links reach.  Texts without
    words are linked with nothing.  Rows without ``doc_id`` get a null
    component; rows of equal ``doc_id`` count as copies only if their texts are.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signatures = stored(docs.mapInArrow(_signatures, "doc_id long, text_hash long, n_shingles long, set_key long, prefix array<long>"), "signatures")
    known = signatures.where("doc_id is not null and n_shingles > 0")

    # Sets with too few shingles in common with any others have no partner.  A shingle that only one set has names
    # that set as its least and its greatest, so shingles that many sets share never meet in one task.
    unshared = (known.select("set_key", F.explode("prefix").alias("shingle"))
                .groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last")).where("set_key = last")
                .groupBy("set_key").agg(F.count("*").alias("unshared")))
    suspects = (known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min_by("text_hash", "doc_id").alias("text_hash"),
                                               F.first("n_shingles").alias("n"), F.first(F.size("prefix")).alias("first"))
                .join(unshared, "set_key", "left").where("first - coalesce(unshared, 0) > floor(n / 25)").select("doc_id", "text_hash"))
    suspects = stored(suspects, "suspects")
    # The suspects grow with the documents, so the join is a shuffled one at every size.  Each names one text of its set,
    # so once repeated rows are dropped, which that shuffle has brought together, no set comes twice.
    text = ["doc_id", "text_hash"]
    sets = stored(docs.join(suspects.hint("shuffle_hash"), text, "left_semi").dropDuplicates(text).select("text")
                  .mapInArrow(_full_sets, "set_key long, shingles array<long>"), "sets")
    shingles = sets.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # The counts are stored, so that adaptive execution sees a plain join and can split the tasks of common shingles.
    counts = stored(shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "counts")
    shared = (shingles.join(counts, "shingle")
              .groupBy("set_key", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"),
                                           F.avg("sets").alias("commonness"))
              .where(F.size("shared") * 100 >= MIN_PERCENT * F.col("n")))

    # In order of frequency, partners share one of the first shingles; those of no other set come before all others.
    spare = F.size("shared") - F.ceil(F.col("n") * MIN_PERCENT / 100).cast("int") + 1
    rare = stored(shared.select("set_key", "n", "commonness", F.slice("shared", F.lit(1), spare)["shingle"].alias("rare")), "rare")
    lists = rare.select("set_key", F.explode("rare").alias("shingle"))
    heads = lists.groupBy("shingle").agg(F.min("set_key").alias("head"), F.count("*").alias("sets")).where("sets > 1")
    # Each set hangs on its least head, and so do its other heads, of which large clusters share most.
    stars = (look_up(lists, heads, "shingle").where("head is not null").select("set_key", "head").distinct()
             .withColumn("least", F.min("head").over(Window.partitionBy("set_key"))))
    clusters = components(stars.select(F.explode(F.array("set_key", "head")).alias("a"), F.col("least").alias("b")).distinct())
    clustered = rare.select("set_key", "n", "commonness").join(clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster")), "set_key")

    # The set with the most common shingles is likely what the others are copies of; only those it misses are compared further.
    # What the search must know of a cluster is joined to the keys, before the shingles are.
    common = F.struct("commonness", "set_key")
    about = clustered.groupBy("cluster").agg(F.max_by("set_key", common).alias("centre"), _parts(F.sum("n")).alias("rows"),
                                             _parts(F.max_by("n", common)).alias("columns"))
    placed = stored(look_up(clustered.select("set_key", "cluster"), about, "cluster"), "placed")
    members = stored(sets.join(placed, "set_key"), "members")
    links = stored(_search(members, members.where("set_key = centre")), "centre-links")
    missed = stored(members.join(links.select(F.col("b").alias("set_key")).distinct(), "set_key", "left_anti"), "missed")
    columns = missed.groupBy("cluster").agg(_parts(F.sum(F.size("shingles"))).alias("columns"))
    compared = lambda df: look_up(df.select("cluster", "set_key", "shingles", "rows"), columns, "cluster").where("columns is not null")
    links = stored(links.union(_search(compared(members), compared(missed))), "links")

    # Only classes of several documents, or with linked classes, need to be looked up.
    merged = components(links).select(F.col("node").alias("set_key"), "component")
    groups = (known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("docs"))
              .join(merged, "set_key", "left").where("docs > 1 or component is not null")
              .withColumn("component", F.coalesce("component", "set_key")))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = look_up(groups.select("set_key", "component"), least, "component").select("set_key", "component_id")
    return (look_up(signatures.select("doc_id", "n_shingles", "set_key"), of_class, "set_key")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id"))
                    .otherwise(F.coalesce("component_id", "doc_id")).alias("component_id")))
