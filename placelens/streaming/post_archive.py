"""One archive of posts that grows with the collector's folder.

Every new file is taken in once, as a file stream with its checkpoint beside
the archive.  The archive has one row per post id and is kept in groups of ids.
As ids grow with time, new files touch the newest groups, and only groups that
a file touches are written again.  What a file says about a post (its first
line, its number of deliveries, a delete notice) adds up in any order, so the
archive doesn't depend on the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placelens.sources.json_lines import FILE_COLUMNS, FILE_OPTIONS, POST_LINE_SCHEMA, numbered_lines, parse_post_lines, quarantine_rows
from placelens.sources.store import TableStore

ARCHIVE, QUARANTINE = "archive", "quarantine"
#: Ids that agree above so many bits share a group: about 19 hours of posts.
GROUP_BITS = 48
LINE_SCHEMA = "file string, line_no long, line string"
_POST = [name for name in POST_LINE_SCHEMA.fieldNames() if name != "id"]


def line_stream(spark: SparkSession, folder: str, files_at_once: int = 1000) -> DataFrame:
    """Lines of all ``.jsonl`` files below a folder, as they arrive; ``numbered_lines`` numbers them."""
    # Files that are older than the newest by more than this age would be passed over.
    reader = spark.readStream.options(**FILE_OPTIONS).option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_at_once)
    return reader.text(folder).select(*FILE_COLUMNS)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per id; a deleted post keeps nothing but its id."""
    merged = rows.groupBy("id").agg(
        F.min_by("post", F.struct("post.file", "post.line_no")).alias("post"), F.sum("deliveries").alias("deliveries"), F.max("deleted").alias("deleted"))
    return merged.withColumn("post", F.when(~F.col("deleted"), F.col("post")))


def _group(post_id: Column) -> Column:
    return F.shiftright(post_id, GROUP_BITS)


def take_in(lines: DataFrame, store: TableStore, tag: str) -> None:
    """Add the posts, delete notices and bad lines of some files to the archive.

    ``lines`` has ``file``, ``line_no`` and ``line``.  A ``tag`` that is already
    in the archive is skipped, so a batch that is run again adds nothing.
    """
    if tag in store.committed_tags(ARCHIVE):
        return
    spark = store.spark
    # Parsed once; the parsed lines are read for the touched groups, the posts and the quarantine.
    staged = store.write(parse_post_lines(lines), f"news-{tag}")
    parsed = spark.read.parquet(staged.path)
    store.append(quarantine_rows(parsed), QUARANTINE, tag)
    is_post = F.col("id").isNotNull()
    news = (parsed.where(is_post | F.col("deleted_id").isNotNull())
            .select(F.coalesce("id", "deleted_id").alias("id"), F.when(is_post, F.struct(*_POST)).alias("post"),
                    is_post.cast("long").alias("deliveries"), (~is_post).alias("deleted")))
    # One value per group of ids reaches the driver.
    touched = [row[0] for row in news.select(_group(F.col("id"))).distinct().collect()]
    stored = store.read_groups(ARCHIVE, only=touched)
    if stored is not None:
        news = news.unionByName(stored.select(*news.columns))
    store.replace_groups(_merged(news).withColumn("ids", _group(F.col("id"))), ARCHIVE, "ids", ["id"], tag=tag)
    store.discard(staged)


def start_archive(lines: DataFrame, archive_dir: str, folder: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Take in all files of a stream that are new since the last run.

    ``lines`` comes from ``line_stream`` with its ``folder``, or has ``file``,
    ``line_no`` and ``line``.  With ``available_now`` the query stops when it
    has caught up; otherwise it looks for new files every ten minutes.
    """
    store = TableStore(lines.sparkSession, f"{archive_dir}/tables")

    def add(batch: DataFrame, number: int) -> None:
        take_in(numbered_lines(batch, folder) if folder else batch, store, f"batch-{number:010d}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 minutes"}
    return lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{archive_dir}/checkpoint").trigger(**trigger).start()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived posts that nobody deleted, with how often each was delivered."""
    rows = TableStore(spark, f"{archive_dir}/tables").read_groups(ARCHIVE)
    if rows is None:
        types = {f.name: f.dataType.simpleString() for f in POST_LINE_SCHEMA} | {"deliveries": "long"}
        return spark.createDataFrame([], ", ".join(f"{name} {types[name]}" for name in ["id", *_POST, "deliveries"]))
    return rows.where(~F.col("deleted")).select("id", "post.*", "deliveries")


def read_quarantine(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    """Every line that is no post, with file, line number and reason."""
    return TableStore(spark, f"{archive_dir}/tables").read_parts(QUARANTINE)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``spark-submit placelens/streaming/post_archive.py JSON_FOLDER ARCHIVE_DIR [--keep-running]``."""
    import argparse

    from placelens.session import get_session

    parser = argparse.ArgumentParser(description="Take new collector files into the post archive.")
    parser.add_argument("folder", help="folder with the collector's .jsonl files, at any depth")
    parser.add_argument("archive_dir", help="folder of the archive on shared storage")
    parser.add_argument("--keep-running", action="store_true", help="go on looking for new files")
    args = parser.parse_args(argv)
    spark = get_session("placelens-post-archive")
    start_archive(line_stream(spark, args.folder), args.archive_dir, args.folder, not args.keep_running).awaitTermination()
    print(f"{read_archive(spark, args.archive_dir).count()} posts in {args.archive_dir}")


if __name__ == "__main__":
    main()
