"""The versioned table store: upserts, commits and half-written versions."""

from __future__ import annotations

import os
import tempfile

from placelens.sources.store import TableStore, read_latest_version


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_adds_and_keeps(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "place string, v double")
    store.upsert(first, "t", ["place"])
    second = spark.createDataFrame([("b", 20.0), ("d", 40.0)], "place string, v double")
    store.upsert(second, "t", ["place"])
    assert rows(store.read("t")) == [("a", 1.0), ("b", 20.0), ("c", 3.0), ("d", 40.0)]
    assert [v.number for v in store.versions("t")] == [1, 2]
    # Applying the same batch again changes nothing but the version number.
    store.upsert(second, "t", ["place"])
    assert rows(store.read("t")) == [("a", 1.0), ("b", 20.0), ("c", 3.0), ("d", 40.0)]


def test_half_written_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write(spark.createDataFrame([("a", 1)], "place string, v int"), "t")
    # A writer that died before committing leaves a folder without _SUCCESS.
    broken = os.path.join(root, "t", "v-00000002")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    assert store.latest("t").number == 1
    assert rows(read_latest_version(spark, os.path.join(root, "t"))) == [("a", 1)]
    # The next write skips the broken folder's number.
    store.write(spark.createDataFrame([("b", 2)], "place string, v int"), "t")
    assert store.latest("t").number == 3
    assert rows(store.read("t")) == [("b", 2)]


def test_tags_record_commits(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write(spark.createDataFrame([("a", 1)], "place string, v int"), "t", tag="2026-03-02")
    assert store.committed_tags("t") == ["2026-03-02"]


def test_upsert_table_by_folder(spark):
    from placelens.sources.store import upsert_table
    folder = os.path.join(tempfile.mkdtemp(prefix="store-"), "avggradebycity")
    upsert_table(spark.createDataFrame([("a", 1.0)], "place string, avg_grade double"), folder)
    upsert_table(spark.createDataFrame([("a", 2.0), ("b", 3.0)], "place string, avg_grade double"),
                 folder)
    assert rows(read_latest_version(spark, folder)) == [("a", 2.0), ("b", 3.0)]


def test_json_posts_with_fixed_schema(spark):
    from placelens.sources.tables import read_posts_json
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up collector lines: one post without links, one cut-off line.
    with open(os.path.join(folder, "part.jsonl"), "w") as f:
        f.write('{"id": 1, "text": "hi", "place": {"country": "United States", '
                '"full_name": "A, CA"}, "entities": {"urls": []}}\n')
        f.write('{"id": 2, "text": "cut\n')
    df = read_posts_json(spark, folder)
    assert df.schema["entities"].dataType.simpleString() == "struct<urls:array<struct<expanded_url:string>>>"
    got = sorted((r["id"], r["text"]) for r in df.collect() if r["id"] is not None)
    assert got == [(1, "hi")]


def test_append_parts_skip_replays_and_unfinished_parts(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    assert store.read_parts("log") is None
    store.append(spark.createDataFrame([(1, "a")], "id long, v string"), "log", "batch-1")
    # A replay of the same batch adds nothing.
    assert store.append(spark.createDataFrame([(1, "a")], "id long, v string"), "log", "batch-1") is None
    store.append(spark.createDataFrame([(2, "b")], "id long, v string"), "log", "batch-2")
    # An attempt that died before committing leaves a folder that is never read.
    broken = os.path.join(root, "log", "part-batch-3-0123456789ab")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    assert sorted(store.parts("log")) == ["batch-1", "batch-2"]
    assert rows(store.read_parts("log")) == [(1, "a"), (2, "b")]


def test_json_posts_inferred_schema(spark):
    from placelens.sources.tables import read_posts_json
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up collector line with one link.
    with open(os.path.join(folder, "part.jsonl"), "w") as f:
        f.write('{"id": 1, "text": "hi", "entities": {"urls": [{"expanded_url": "http://a.com"}]}}\n')
    df = read_posts_json(spark, folder, infer=True)
    row = df.collect()[0]
    assert row["id"] == 1 and row["entities"]["urls"][0]["expanded_url"] == "http://a.com"


def test_groups_are_computed_once_to_be_stored(spark):
    computed = spark.sparkContext.accumulator(0)

    def row(i):
        computed.add(1)
        return (None if i % 10 == 9 else i % 3, i, f"item {i}")

    df = spark.createDataFrame(spark.sparkContext.range(0, 1000, numSlices=4).map(row), "day int, id long, item string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace_groups(df, "t", "day", ["id"])
    assert computed.value == 1000
    stored = {(r["day"], r["id"], r["item"]) for r in store.read_groups("t").collect()}
    assert stored == {(None if i % 10 == 9 else i % 3, i, f"item {i}") for i in range(1000)}
