"""The place tables of every collection day, kept so that any day can be loaded again.

All days come out of one pass over the posts, with the day as part of the
grouping key.  A load computes the days whose posts have changed since they
were stored, such as today's, or one for which late files came in, and puts all
tables of these days in place of the earlier ones in a single write.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import domains as D
from placelens.operators import metrics as M
from placelens.operators import text as TX
from placelens.operators.activity import utc_date
from placelens.operators.frequencies import rank_frequencies
from placelens.operators.posts import us_posts
from placelens.plans.batch import DOMAINS, HASHTAGS, KEYWORDS, METRIC_TABLES, measured_posts
from placelens.session import new_work_dir
from placelens.sources.store import TableStore

BY_DAY = "place_tables_by_day"
ENTRY = "day date, table_name string, place string, rank int, item string, value double"
_HOSTS = "hosts"
#: What each metric table averages, and by how much the sum is too large.
_MEASURES = {"avggradebycity": ("grade_tenths", 10), "avgtweetlengthbycity": ("text_length", 1),
             "avgfollowersbycity": ("followers_count", 1), "avgstatusesbycity": ("statuses_count", 1)}


def _totals(raw: DataFrame, stop_pattern: str | None) -> DataFrame:
    """Sums and counts of everything that the tables hold, per day, place, table and item."""
    def entry(table: str, item: Column, value: Column) -> Column:
        return F.struct(F.lit(table).alias("table_name"), item.alias("item"), value.cast("long").alias("value"))

    posts = measured_posts(raw, stop_pattern, ["collected_at"])
    lists = F.array(
        F.array(*[entry(table, F.lit(None).cast("string"), F.col(column)) for table, (column, _) in _MEASURES.items()]),
        F.transform("terms", lambda t: entry(KEYWORDS, t["item"], t["freq"])),
        F.transform("tags", lambda tag: entry(HASHTAGS, tag, F.lit(1))),
        F.when(F.col("host") != "", F.array(entry(_HOSTS, F.col("host"), F.lit(1)))))
    items = posts.select(utc_date(F.col("collected_at")).alias("day"), "place",
                         F.flatten(F.filter(lists, lambda items: items.isNotNull())).alias("items"))
    return (TX.explode_items(items, "items").groupBy("day", "place", "t.table_name", "t.item")
            .agg(F.sum("t.value").alias("total"), F.count("t.value").alias("n")))


def day_tables(raw: DataFrame, stop_terms: DataFrame, suffix_lines: DataFrame) -> DataFrame:
    """All entries of the seven place tables of every UTC collection day.

    Means have rank 0 and no item.  Keywords, hashtags and linked domains are
    ranked from 1 by their count.  A place without keywords or hashtags on a
    day has one empty entry with count 0.
    """
    spark, folder = raw.sparkSession, new_work_dir(raw.sparkSession, "day-totals")
    _totals(raw, TX.stop_word_pattern(stop_terms)).write.parquet(folder)
    totals = spark.read.parquet(folder)
    table, keys = F.col("table_name"), ["day", "table_name", "place"]

    scale = reduce(lambda c, name: c.when(table == name, _MEASURES[name][1]), _MEASURES, F)
    means = totals.where(table.isin(*_MEASURES)).select(
        *keys, F.lit(0).alias("rank"), "item", F.try_divide(F.col("total").cast("double"), (F.col("n") * scale).cast("double")).alias("value"))
    hosts = totals.where(table == _HOSTS).select("day", "place", F.col("item").alias("host"), F.col("total").alias("n"))
    domains = (D.resolve_domains(hosts, D.suffix_rules(suffix_lines)).groupBy("day", "place", F.col("domain").alias("item"))
               .agg(F.sum("n").alias("freq")).withColumn("table_name", F.lit(DOMAINS)))
    # Only keywords are held against the stop list; hashtags have no term there, so they all stay.
    counts = totals.where(table.isin(KEYWORDS, HASHTAGS)).select(
        *keys, F.when(table == KEYWORDS, F.col("item")).alias("item"), F.col("item").alias("entry"), F.col("total").alias("freq"))
    lists = TX.remove_stop_terms(counts, stop_terms).select(*keys, F.col("entry").alias("item"), "freq")
    # Every place gets an empty entry. With count 0 it is ranked last, so it is the first only of a list without items.
    empty = totals.where(table == "avggradebycity").select(
        "day", F.explode(F.array(F.lit(KEYWORDS), F.lit(HASHTAGS))).alias("table_name"), "place", F.lit("").alias("item"), F.lit(0).cast("long").alias("freq"))
    ranked = rank_frequencies(lists.unionByName(empty).unionByName(domains), keys=keys).where("freq > 0 or rank = 1")
    return means.union(ranked.select(*keys, "rank", "item", F.col("freq").cast("double")))


def load_days(raw: DataFrame, stop_terms: DataFrame, suffix_lines: DataFrame, out_dir: str) -> DataFrame:
    """Store the tables of all days in ``raw`` that are new or whose posts have changed; return all stored entries.

    ``raw`` holds each of its days whole, such as everything collected since
    some midnight.  Days are told apart by a checksum of their posts, so loading
    the same posts again writes nothing, and days that ``raw`` lacks stay.  A
    load that fails leaves every day as it was.
    """
    spark, store = raw.sparkSession, TableStore(raw.sparkSession, out_dir)
    day = utc_date(F.col("collected_at"))
    checksum = F.sum(F.xxhash64("id", "collected_at").cast("decimal(38,0)")).cast("string").alias("checksum")
    # One row per day reaches the driver.
    found = {(r["day"], r["checksum"]) for r in us_posts(raw, ["collected_at"]).groupBy(day.alias("day")).agg(checksum).collect()}
    stored = store.read_groups(BY_DAY)
    if stored is not None:
        found -= {tuple(r) for r in stored.select("day", "checksum").distinct().collect()}
    if found:
        days = sorted(d for d, _ in found)
        midnight = lambda d: dt.datetime.combine(d, dt.time(0), tzinfo=dt.timezone.utc)
        posts = raw.where(day.isin(days) & (F.col("collected_at") >= midnight(days[0])) & (F.col("collected_at") < midnight(days[-1] + dt.timedelta(1))))
        entries = day_tables(posts, stop_terms, suffix_lines)
        checksums = F.broadcast(spark.createDataFrame(sorted(found), "day date, checksum string"))
        store.replace_groups(entries.join(checksums, "day"), BY_DAY, "day", ["table_name", "place", "rank"])
    return read_days(spark, out_dir)


def read_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored entries, each day as it was last loaded."""
    stored = TableStore(spark, out_dir).read_groups(BY_DAY)
    columns = [c.split()[0] for c in ENTRY.split(", ")]
    return spark.createDataFrame([], ENTRY) if stored is None else stored.select(*columns)


def newest_metrics(days: DataFrame) -> DataFrame:
    """The four means of every place on its newest day, with that day as ``batch_date``."""
    value = lambda name: F.max_by("value", F.when(F.col("table_name") == name, F.col("day")))
    return (days.where(F.col("table_name").isin(*METRIC_TABLES)).groupBy("place")
            .agg(F.max("day").alias("batch_date"), *[value(name).alias(column) for name, column in METRIC_TABLES.items()])
            .select("place", "batch_date", *M.METRIC_COLUMNS))


def newest_items(days: DataFrame, table: str) -> DataFrame:
    """Counts of every place's keywords, hashtags or domains on the newest day that the table has the place."""
    rows = days.where(F.col("table_name") == table)
    newest = rows.groupBy("place").agg(F.max("day").alias("day"))
    return (rows.join(newest, ["place", "day"], "left_semi").where("value > 0")
            .select("place", "item", F.col("value").cast("long").alias("freq"), F.col("day").alias("batch_date")))
