"""Item frequencies per place: keywords, hashtags and domains.

The long form ``(place, item, freq)`` is the working shape.  Counting is a
hash aggregate on ``(place, item)``: partial counts are made inside each task
and the shuffle spreads a busy place over many partitions by item.  Lists are
only packed into one row per place at the very end, because that is the
stored shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.text import (
    explode_items,
    remove_stop_terms,
    stop_word_pattern,
    with_terms,
)
from placelens.session import ensure_checkpoint_dir

FREQ_COLUMNS = ["place", "item", "freq"]


def merge_frequencies(*tables: DataFrame) -> DataFrame:
    """Sum counts per (place, item) over any number of frequency tables.

    Associative and commutative, so tables from any split of the posts merge
    to the table of all posts.
    """
    union = reduce(lambda a, b: a.unionByName(b), [t.select(*FREQ_COLUMNS) for t in tables])
    return union.groupBy("place", "item").agg(F.sum("freq").alias("freq"))


def keywords_by(posts: DataFrame, stop_terms: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences of each key term per group of ``keys``, stop entries removed.

    Items are summed per group straight from the per-post arrays, so no post
    id is needed and the shuffle carries one partial count per group, item
    and task.
    """
    items = with_terms(posts.select(*keys, "text"), stop_word_pattern(stop_terms))
    counts = (explode_items(items.select(*keys, "terms"), "terms")
              .groupBy(*keys, F.col("t.item").alias("item"))
              .agg(F.sum("t.freq").alias("freq")))
    return remove_stop_terms(counts, stop_terms)


def keywords_by_place(posts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Occurrences of each key term or phrase per place, stop entries removed."""
    return keywords_by(posts, stop_terms, ["place"])


def hashtags_by_place(posts: DataFrame) -> DataFrame:
    """Posts per (place, tag); a tag counts once per post."""
    tags = posts.select("place", F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))
    return tags.groupBy("place", "item").agg(F.count(F.lit(1)).alias("freq"))


def _order(desc_col: str = "freq", asc_col: str = "item") -> list[Column]:
    return [F.col(desc_col).desc(), F.col(asc_col).asc()]


def top_k_by_place(freq: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` items of each place by freq descending, then item.

    ``row_number() <= k`` lets Spark plan a WindowGroupLimit that keeps only
    the top ``k`` per place inside each task before the shuffle, so a place
    with millions of items sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("place").orderBy(*_order())
    return (freq.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("place", F.col("rank").cast("int").alias("rank"), "item", "freq"))


def rank_frequencies(freq: DataFrame, partitions: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Rank every item within its place, or group of ``keys``: 1, 2, 3, ... by freq desc, item asc.

    A window over ``place`` would send each place to a single task, and one
    place may hold a large share of all items.  Instead the rows are sorted
    globally by (place, -freq, item) with range partitioning, which splits a
    big place across many tasks.  Each row's rank is then its offset within
    its sorted partition plus the number of the place's rows in earlier
    partitions.  Those counts form a table of at most one row per place and
    partition.  The sorted rows are checkpointed to the shared checkpoint
    folder, so both uses see the same partitioning even after a lost executor.
    """
    spark, keys = freq.sparkSession, keys or ["place"]
    ensure_checkpoint_dir(spark)
    order = [*map(F.col, keys), F.col("freq").desc(), F.col("item")]
    # Without a given count, AQE sizes the ranges to the data; coalescing
    # only merges neighbouring ranges, so the partitions stay in order.
    rows = freq.select(*keys, "item", "freq")
    spread = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    sorted_rows = (spread
                   .sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    spans = (sorted_rows.groupBy("_part", *keys)
             .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = sorted_rows.join(spans, ["_part", *keys])
    rank = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return ranked.select(*keys, "item", "freq", rank.cast("int").alias("rank"))


def pack_frequencies(freq: DataFrame, list_name: str = "wordlist",
                     freq_name: str = "freqlist", keys: list[str] | None = None) -> DataFrame:
    """One row per place: all items ordered by freq desc, item asc, and their counts.

    The two lists are aligned and untruncated; that is the stored shape, so a
    place's whole list necessarily ends up in one row.  ``keys`` replaces the
    grouping key ``place`` (for example with ``day, place``).
    """
    keys = keys or ["place"]
    entries = F.sort_array(F.collect_list(F.struct((-F.col("freq")).alias("neg"),
                                                   F.col("item"), F.col("freq"))))
    packed = freq.groupBy(*keys).agg(entries.alias("_e"))
    return packed.select(*keys,
                         F.col("_e.item").alias(list_name),
                         F.col("_e.freq").alias(freq_name))


def pack_frequencies_paged(freq: DataFrame, page_size: int = 10_000,
                           list_name: str = "wordlist", freq_name: str = "freqlist",
                           partitions: int | None = None) -> DataFrame:
    """The packed lists cut into pages of at most ``page_size`` items.

    One row per (place, page), pages numbered from 1 in rank order, so no row
    or task ever holds more than ``page_size`` items however large a place's
    vocabulary grows.  Concatenating a place's pages in page order gives the
    unpaged lists.  Ranks come from ``rank_frequencies``, which splits a big
    place over many tasks.
    """
    ranked = rank_frequencies(freq, partitions).withColumn(
        "page", ((F.col("rank") - 1) / page_size).cast("int") + 1)
    entries = F.sort_array(F.collect_list(F.struct("rank", "item", "freq")))
    packed = ranked.groupBy("place", "page").agg(entries.alias("_e"))
    return packed.select("place", "page", F.col("_e.item").alias(list_name),
                         F.col("_e.freq").alias(freq_name))


def fill_empty_places(packed: DataFrame, places: DataFrame, list_name: str = "wordlist",
                      freq_name: str = "freqlist", keys: list[str] | None = None) -> DataFrame:
    """Give places without items the lists [''] and [0]."""
    keys = keys or ["place"]
    all_places = places.select(*keys).distinct()
    return (all_places.join(packed, keys, "left")
            .select(*keys,
                    F.coalesce(F.col(list_name), F.array(F.lit(""))).alias(list_name),
                    F.coalesce(F.col(freq_name), F.array(F.lit(0).cast("long"))).alias(freq_name)))


def label_top_items(top: DataFrame) -> DataFrame:
    """'item -- freq' strings in rank order for each place of a top-k table."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "item", "freq")))
    return (top.groupBy("place").agg(entries.alias("_e"))
            .select("place", F.transform(
                "_e", lambda e: F.concat(e["item"], F.lit(" -- "), e["freq"].cast("string")))
                .alias("labels")))
