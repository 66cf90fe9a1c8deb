"""Delete notices, moves between cities and late posts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from placelens.operators.deletions import ingest_without_deleted
from placelens.operators.sequences import late_for_window, moves_between_places
from placelens.sources.store import TableStore
from placelens.sources.tables import POST_SCHEMA


def posts(spark, rows):
    # Made-up posts: id, author, city, hour:minute of writing, hour:minute of collection.
    at = lambda clock: f"2026-03-02T{clock}:00Z" if clock else None
    return spark.read.schema(POST_SCHEMA).json(spark.sparkContext.parallelize([json.dumps({
        "id": id, "created_at": at(written), "collected_at": at(collected), "text": "see #this", "user": {"id": author},
        "place": {"full_name": city, "country": "United States"}}) for id, author, city, written, collected in rows]))


def test_deleted_posts_stay_out(spark):
    notice = lambda id: json.dumps({"delete": {"status": {"id": id}}})
    post = lambda id, **more: json.dumps({"id": id, "text": "made up", **more})
    lines = [notice(1), post(1), post(2), post(1), notice(1), notice(9), notice("2"), notice(2)[:-1], post(3, delete={"status": {"id": 2}}), None, ""]
    frame = lambda lines: spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="deletions-"))
    report = ingest_without_deleted(frame(lines), store)
    assert sorted(map(tuple, report.collect())) == [(1, 2, 2), (9, 1, 0)]
    assert sorted(r["id"] for r in store.read("posts").collect()) == [2, 3]
    ingest_without_deleted(frame([post(1), post(2)]), store)
    assert [r["id"] for r in store.read("posts").collect()] == [2]


def test_moves_between_places(spark):
    a, b = "Austin, TX", "Boston, MA"
    rows = [(1, 7, a, "08:00", "08:00"), (2, 7, b, "08:10", "08:10"), (3, 7, b, "08:20", "08:20"), (4, 7, a, "11:00", "11:00"),
            (4, 7, b, "11:00", "12:00"),  # a later copy
            (5, 7, "Texas, USA", "11:30", "11:30"), (6, 7, a, "12:00", "12:00"), (7, 7, b, "12:00", "12:00"),
            (8, 8, a, "08:00", "08:00"), (9, 8, b, "20:00", "20:00"), (10, None, b, "08:00", "08:00"), (11, 8, a, None, "21:00")]
    assert sorted(map(tuple, moves_between_places(posts(spark, rows)).collect())) == [(a, b, 3, 2), (b, a, 1, 1)]
    assert moves_between_places(posts(spark, [])).count() == 0


def test_late_posts(spark):
    city = "Austin, TX"
    rows = [(1, 1, city, "10:59", "11:00"), (2, 1, city, "12:59", "13:00"), (3, 1, city, "10:59", "13:05"),
            (4, 1, "Elsewhere", "13:00", "13:05"), (5, 1, city, "10:00", "13:06"), (5, 1, city, "10:00", "13:06"), (6, 1, None, None, "13:07")]
    hour = lambda h: dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc).timestamp()
    got = {r["hour_start"].timestamp(): (r["posts"], r["dropped"]) for r in late_for_window(posts(spark, rows)).collect()}
    assert got == {hour(10): (4, 2), hour(12): (1, 0), hour(13): (1, 0)}
