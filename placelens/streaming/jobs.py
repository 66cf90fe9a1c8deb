"""Stream jobs run once over a posts table, each taking ``(spark, tables_dir)``.

Each job streams ``<tables_dir>/posts.parquet`` through its streaming query
with an ``availableNow`` trigger, so it processes everything that is there,
commits its checkpoint and stops; the stored result is then read back.  The
same starters run continuously when given ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.operators.domains import suffix_rules
from placelens.session import new_work_dir
from placelens.sources import tables as T
from placelens.streaming import place_streams as S
from placelens.streaming import post_archive as A


def _posts_source(tables_dir: str) -> str:
    return T.table_path(tables_dir, T.POSTS)


def streaming_place_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream-place-tables")
    S.start_place_tables(spark, _posts_source(tables_dir), out).awaitTermination()
    return S.read_place_tables(spark, out)


def streaming_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream-hashtags")
    S.start_hashtag_counts(spark, _posts_source(tables_dir), out).awaitTermination()
    return S.read_hashtag_counts(spark, out)


def streaming_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream-domains")
    S.start_domain_counts(spark, _posts_source(tables_dir), out).awaitTermination()
    rules = suffix_rules(T.read_table(spark, tables_dir, T.DOMAIN_SUFFIXES))
    return S.read_domain_counts(spark, out, rules)


def streaming_dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream-dedup")
    S.start_dedup_posts(spark, _posts_source(tables_dir), out).awaitTermination()
    return S.read_dedup_posts(spark, out)


def streaming_windowed_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream-windows")
    S.start_windowed_hashtags(spark, _posts_source(tables_dir), out).awaitTermination()
    return S.read_windowed_hashtags(spark, out)


def post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the collector's lines into a fresh archive; return its posts."""
    out = new_work_dir(spark, "archive")
    lines = S.file_stream(spark, T.table_path(tables_dir, T.POST_LINES), A.LINE_SCHEMA)
    A.start_archive(lines, out).awaitTermination()
    return A.read_archive(spark, out)
