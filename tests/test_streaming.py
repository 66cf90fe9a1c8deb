"""Streams over posts split into daily files equal the batch results,
whatever the micro-batch sizes and across a stop and restart."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from placelens.operators.domains import suffix_rules
from placelens.plans import jobs
from placelens.sources import tables as T
from placelens.streaming import place_streams as S

from .conftest import tables_dir


def split_by_day(folder: str) -> list[pa.Table]:
    """The posts table cut into one table per UTC collection day, in day order."""
    table = pq.read_table(f"{folder}/posts.parquet")
    days = pc.floor(pc.divide(pc.cast(pc.cast(table["collected_at"], pa.int64()), pa.float64()),
                              86_400_000_000.0))
    table = table.append_column("_day", days)
    out = []
    for day in sorted(set(days.to_pylist())):
        part = table.filter(pc.equal(table["_day"], day)).drop_columns(["_day"])
        out.append(part.sort_by("collected_at"))
    return out


def write_parts(parts: list[pa.Table], source: str, start: int) -> None:
    """Write the parts as files whose modification times follow their order.

    The file source takes files in modification-time order, so distinct,
    increasing times make the posts arrive in collection order.
    """
    for i, part in enumerate(parts, start):
        path = os.path.join(source, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        stamp = 1_700_000_000 + 60 * i
        os.utime(path, (stamp, stamp))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def same(a: dict, b: dict) -> None:
    assert a.keys() == b.keys()
    for k in a:
        for c, v in a[k].items():
            w = b[k][c]
            if isinstance(v, float) or isinstance(w, float):
                assert (v is None and w is None) or math.isclose(v, w), (k, c)
            else:
                assert v == w, (k, c)


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def parts(folder):
    return split_by_day(folder)


def run_in_two_halves(spark, parts, start, read, max_files=3):
    """Stream the first half, stop, add the second half and restart."""
    source = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = len(parts) // 2
    write_parts(parts[:half], source, 0)
    start(spark, source, out, max_files_per_trigger=max_files).awaitTermination()
    write_parts(parts[half:], source, half)
    start(spark, source, out, max_files_per_trigger=max_files).awaitTermination()
    return read(out)


def test_place_tables_stream(spark, folder, parts):
    got = run_in_two_halves(spark, parts, S.start_place_tables,
                            lambda out: S.read_place_tables(spark, out))
    same(by_key(got, "place"), by_key(jobs.place_metrics(spark, folder), "place"))


def test_hashtag_stream(spark, folder, parts):
    got = run_in_two_halves(spark, parts, S.start_hashtag_counts,
                            lambda out: S.read_hashtag_counts(spark, out), max_files=5)
    same(by_key(got, "place", "item"), by_key(jobs.hashtags_by_place(spark, folder), "place", "item"))


def test_domain_stream(spark, folder, parts):
    rules = suffix_rules(T.read_table(spark, folder, T.DOMAIN_SUFFIXES))
    got = run_in_two_halves(spark, parts, S.start_domain_counts,
                            lambda out: S.read_domain_counts(spark, out, rules))
    same(by_key(got, "place", "item"), by_key(jobs.domains_by_place(spark, folder), "place", "item"))


def test_dedup_stream(spark, folder, parts):
    got = run_in_two_halves(spark, parts, S.start_dedup_posts,
                            lambda out: S.read_dedup_posts(spark, out), max_files=1)
    same(by_key(got, "id"), by_key(jobs.dedup_posts(spark, folder), "id"))


def test_windowed_hashtags_close_after_watermark(spark, parts):
    source = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    write_parts(parts, source, 0)
    S.start_windowed_hashtags(spark, source, out, max_files_per_trigger=4).awaitTermination()
    got = S.read_windowed_hashtags(spark, out).collect()
    assert got, "closed windows are written"
    for r in got:
        assert r["window_end"] - r["window_start"] == dt.timedelta(hours=1)
        assert r["posts"] >= 1


@pytest.mark.parametrize("stream_name,batch_name,keys", [
    ("streaming_domain_counts", "domains_by_place", ("place", "item")),
    ("streaming_hashtag_counts", "hashtags_by_place", ("place", "item")),
    ("streaming_place_tables", "place_metrics", ("place",)),
    ("streaming_dedup_posts", "dedup_posts", ("id",)),
])
def test_stream_jobs_equal_batch_on_odd_rows(spark, stream_name, batch_name, keys):
    from placelens.streaming import jobs as stream_jobs
    d = tables_dir("odd")
    same(by_key(getattr(stream_jobs, stream_name)(spark, d), *keys),
         by_key(getattr(jobs, batch_name)(spark, d), *keys))


def test_windowed_counts_never_exceed_exact_counts(spark, folder, parts):
    from pyspark.sql import functions as F

    from placelens import functions as PF
    from placelens.operators.posts import us_posts
    source = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    write_parts(parts, source, 0)
    S.start_windowed_hashtags(spark, source, out, max_files_per_trigger=3).awaitTermination()
    got = by_key(S.read_windowed_hashtags(spark, out), "window_start", "place", "item")
    posts = us_posts(T.read_table(spark, folder, T.POSTS), ["created_at"]).where("created_at IS NOT NULL")
    exact = (posts.select(F.window("created_at", "1 hour").start.alias("window_start"), "place",
                          F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))
             .groupBy("window_start", "place", "item").agg(F.count(F.lit(1)).alias("posts")))
    want = by_key(exact, "window_start", "place", "item")
    assert got
    for key, row in got.items():
        assert key in want and row["posts"] <= want[key]["posts"], key
