"""Structured Streaming versions of the place tables.

Posts arrive as files in a folder (or one Parquet file) and are read with
the fixed post schema.  The counting jobs keep running sums in Spark's
checkpointed state store and use the ``update`` output mode: each micro-batch
emits the full current value of every key it touched.  The place metrics
(one row per place) are upserted into a versioned ``TableStore`` table; the
hashtag and host counts, which only grow, are appended per micro-batch and
read as the largest value per key; the de-duplicating stream appends only
the ids that are new in the batch.  Because the rows carry totals rather
than increments, replaying a micro-batch after a failure writes the same
values again (or nothing), so results never double count.  No watermark
drops late rows in these jobs: a post collected days late still counts.

The trending-hashtag job is the exception: it counts per hourly window of
writing time, closes windows once the watermark passes them, and appends
the closed windows through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from placelens import functions as PF
from placelens.operators import domains as D
from placelens.operators import metrics as M
from placelens.operators.posts import us_posts
from placelens.sources.store import TableStore
from placelens.sources.tables import POST_SCHEMA


def read_post_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts arriving as Parquet files under ``source``."""
    return file_stream(spark, source, POST_SCHEMA, max_files_per_trigger)


def file_stream(spark: SparkSession, source: str, schema: T.StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files under ``source`` (a folder or one file).

    A single file is given to the file stream source as a one-name glob
    with its folder as the base path, because the source expects a folder.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        folder, _, name = source.rpartition("/")
        reader = reader.option("basePath", folder)
        source = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _upsert_sink(store: TableStore, table: str, keys: list[str], finish=None):
    """A foreachBatch function that upserts each micro-batch's rows by key.

    A micro-batch already committed under its id is skipped, so a replay after
    a restart leaves the table as it is.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:010d}"
        if tag in store.committed_tags(table):
            return
        rows = finish(batch) if finish else batch
        store.upsert(rows, table, keys, tag=tag)
    return write


def _append_sink(store: TableStore, table: str):
    """A foreachBatch function that appends each micro-batch's updated rows.

    Used for running counts, which only grow: the newest value of a key is its
    largest, so readers take the maximum per key and the table is never
    rewritten.  A replayed batch adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, table, f"batch-{batch_id:010d}")
    return write


def _latest_counts(store: TableStore, table: str, keys: list[str], count: str) -> DataFrame:
    parts = store.read_parts(table)
    return parts.groupBy(*keys).agg(F.max(count).alias(count))


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool,
         mode: str = "update") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- place metrics -----------------------------------------------------------

def place_metric_updates(posts: DataFrame) -> DataFrame:
    """Running partial sums of the four metrics per place."""
    measured = M.with_post_measures(us_posts(posts))
    return M.place_partials(measured)


def start_place_tables(spark: SparkSession, source: str, out_dir: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the stored place metric table (``place_metrics``) current."""
    store = TableStore(spark, f"{out_dir}/tables")
    updates = place_metric_updates(read_post_stream(spark, source, max_files_per_trigger))
    sink = _upsert_sink(store, "place_metrics", ["place"],
                        finish=lambda b: b.select("place", *M.means_from_partials()))
    return _run(updates, sink, f"{out_dir}/checkpoint", available_now)


def read_place_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    return TableStore(spark, f"{out_dir}/tables").read("place_metrics")


# --- hashtag counts --------------------------------------------------------------

def hashtag_count_updates(posts: DataFrame) -> DataFrame:
    tags = us_posts(posts).select(
        "place", F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))
    return tags.groupBy("place", "item").agg(F.count(F.lit(1)).alias("freq"))


def start_hashtag_counts(spark: SparkSession, source: str, out_dir: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    store = TableStore(spark, f"{out_dir}/tables")
    updates = hashtag_count_updates(read_post_stream(spark, source, max_files_per_trigger))
    return _run(updates, _append_sink(store, "hashtags"), f"{out_dir}/checkpoint", available_now)


def read_hashtag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current (place, item, freq): the largest appended count of each key."""
    return _latest_counts(TableStore(spark, f"{out_dir}/tables"), "hashtags",
                          ["place", "item"], "freq")


# --- domain counts ------------------------------------------------------------------

def host_count_updates(posts: DataFrame) -> DataFrame:
    """Running linked-post counts per (place, host of the first link)."""
    return D.post_hosts(us_posts(posts)).groupBy("place", "host").agg(
        F.count(F.lit(1)).alias("n"))


def start_domain_counts(spark: SparkSession, source: str, out_dir: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-(place, host) counts current; domains are resolved on read.

    Hosts are counted in the stream because resolving a host to its domain
    needs the best of several suffix rules per host, an aggregation that the
    batch side does once per distinct host.
    """
    store = TableStore(spark, f"{out_dir}/tables")
    updates = host_count_updates(read_post_stream(spark, source, max_files_per_trigger))
    return _run(updates, _append_sink(store, "place_hosts"), f"{out_dir}/checkpoint",
                available_now)


def read_domain_counts(spark: SparkSession, out_dir: str, rules: DataFrame) -> DataFrame:
    """Current (place, domain, freq) from the stored host counts."""
    hosts = _latest_counts(TableStore(spark, f"{out_dir}/tables"), "place_hosts",
                           ["place", "host"], "n")
    return (D.resolve_domains(hosts, rules)
            .groupBy("place", F.col("domain").alias("item"))
            .agg(F.sum("n").alias("freq")))


# --- de-duplication -----------------------------------------------------------------

DEDUP_COLUMNS = ["id", "created_at", "collected_at", "place", "country",
                 "followers_count", "statuses_count", "text"]


def first_copy_updates(posts: DataFrame) -> DataFrame:
    """The first-collected copy of every post id seen so far, with when it was seen.

    ``first_seen`` and ``last_seen`` are the earliest and latest micro-batch
    times at which the id arrived (a streaming query's current timestamp is
    its micro-batch time, and a replayed batch gets the same time), so an id
    is new in a batch exactly when the two are equal.
    """
    row = F.struct(
        F.col("created_at"), F.col("collected_at"),
        F.col("place.full_name").alias("place"), F.col("place.country").alias("country"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.statuses_count").alias("statuses_count"), F.col("text"))
    return (posts.where(F.col("id").isNotNull())
            .withColumn("_seen", F.current_timestamp())
            .groupBy("id")
            .agg(F.min_by(row, F.col("collected_at")).alias("r"),
                 F.min("_seen").alias("first_seen"), F.max("_seen").alias("last_seen")))


def _append_new_ids(store: TableStore, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("id", "r.*")
        store.append(new, table, f"batch-{batch_id:010d}")
    return write


def start_dedup_posts(spark: SparkSession, source: str, out_dir: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass each post id on once, as its first-collected copy.

    The state store remembers every id with its first copy, so a copy that
    arrives later, however late, or after a restart, passes nothing on.  Each
    micro-batch appends only the ids it saw first, so the output grows by new
    posts and is never rewritten.  Within a micro-batch the earliest collected
    copy wins; across batches the first to arrive does, so files should
    arrive in collection order (the file source takes them by modification
    time).
    """
    store = TableStore(spark, f"{out_dir}/tables")
    updates = first_copy_updates(read_post_stream(spark, source, max_files_per_trigger))
    return _run(updates, _append_new_ids(store, "posts"), f"{out_dir}/checkpoint", available_now)


def read_dedup_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = TableStore(spark, f"{out_dir}/tables").read_parts("posts")
    if parts is None:
        schema = ("id bigint, created_at timestamp, collected_at timestamp, place string, "
                  "country string, followers_count bigint, statuses_count bigint, text string")
        return spark.createDataFrame([], schema)
    return parts.select(*DEDUP_COLUMNS)


# --- trending hashtags in hourly windows -------------------------------------------

def windowed_hashtags(posts: DataFrame, window: str = "1 hour",
                      lateness: str = "2 hours") -> DataFrame:
    """Posts per (hour of writing, place, tag), closed after ``lateness``."""
    tagged = us_posts(posts, ["created_at"]).where(F.col("created_at").isNotNull()).select(
        "created_at", "place",
        F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))
    counts = (tagged.withWatermark("created_at", lateness)
              .groupBy(F.window("created_at", window), "place", "item")
              .agg(F.count(F.lit(1)).alias("posts")))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "place", "item", "posts")


def start_windowed_hashtags(spark: SparkSession, source: str, out_dir: str,
                            available_now: bool = True, lateness: str = "2 hours",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    counts = windowed_hashtags(read_post_stream(spark, source, max_files_per_trigger),
                               lateness=lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/windows")
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_windowed_hashtags(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/windows")
