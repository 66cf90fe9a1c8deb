"""The post archive over folders of raw files; all posts and notices here are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from placelens.plans import batch
from placelens.sources.json_lines import read_line_files
from placelens.sources.store import TableStore
from placelens.streaming import post_archive as A


def post(id, text="hi"):
    return json.dumps({"id": id, "text": text, "user": {"followers_count": "7"}, "geo": None})


def notice(id):
    return json.dumps({"delete": {"status": {"id": id}}})


# Ids far apart, so that they fall into several groups.
DAY = 1 << A.GROUP_BITS
FILES = {
    "c 1/00.jsonl": [post(5, "first"), post(5, "again"), post(DAY + 1), "", '{"id": 3'],
    "c 1/01.jsonl": [post(5, "later file"), notice(DAY + 1), post(2 * DAY, "late copy")],
    "a+0/02.jsonl": [notice(9 * DAY), post(2 * DAY, "first by name"), post(8)],
    "c 1/03.jsonl": [post(9 * DAY), notice(8), "[1]"],
}
WANT = {5: ("c 1/00.jsonl", 1, "first", 3), 2 * DAY: ("a+0/02.jsonl", 2, "first by name", 2)}
BAD = {("c 1/00.jsonl", 4, "empty"), ("c 1/00.jsonl", 5, "malformed"), ("c 1/01.jsonl", 2, "notice"), ("a+0/02.jsonl", 1, "notice"),
       ("c 1/03.jsonl", 2, "notice"), ("c 1/03.jsonl", 3, "malformed")}


def put(folder, name, lines, end="\n"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def run(spark, folder, out):
    A.start_archive(A.line_stream(spark, str(folder)), out, str(folder)).awaitTermination()
    return {r.id: (r.file, r.line_no, r.text, r.deliveries) for r in A.read_archive(spark, out).collect()}


@pytest.mark.parametrize("steps", [[[0, 1, 2, 3]], [[3], [2], [1], [0]], [[1, 2], [0, 3]]])
def test_the_order_of_files_does_not_matter(spark, tmp_path, steps):
    names, folder, out = list(FILES), tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    for step in steps:
        for i in step:
            put(folder, names[i], FILES[names[i]], end="\r\n" if i == 0 else "\n")
        got = run(spark, folder, out)
    assert got == WANT
    assert {(r.file, r.line_no, r.reason) for r in A.read_quarantine(spark, out).collect()} == BAD
    # Nothing new: nothing is written, also when a file is offered again.
    versions = TableStore(spark, f"{out}/tables").versions(A.ARCHIVE)
    put(folder, names[0], FILES[names[0]])
    assert run(spark, folder, out) == WANT
    assert TableStore(spark, f"{out}/tables").versions(A.ARCHIVE) == versions


def test_a_batch_that_failed_is_taken_in_once(spark, tmp_path, monkeypatch):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    put(folder, "0.jsonl", [post(1), "{"])
    run(spark, folder, out)
    put(folder, "1.jsonl", [post(1), post(2), "{"])
    whole = TableStore.replace_groups
    monkeypatch.setattr(TableStore, "replace_groups", lambda *a, **b: 1 / 0)
    with pytest.raises(Exception, match="division"):
        run(spark, folder, out)
    assert {r.id: r.deliveries for r in A.read_archive(spark, out).collect()} == {1: 1}
    monkeypatch.setattr(TableStore, "replace_groups", whole)
    assert {i: r[3] for i, r in run(spark, folder, out).items()} == {1: 2, 2: 1}
    assert A.read_quarantine(spark, out).count() == 2


def test_only_touched_groups_are_written_again(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    put(folder, "0.jsonl", [post(1), post(DAY), post(2 * DAY)])
    run(spark, folder, out)
    put(folder, "1.jsonl", [notice(DAY)])
    assert set(run(spark, folder, out)) == {1, 2 * DAY}
    newest = spark.read.parquet(TableStore(spark, f"{out}/tables").latest(A.ARCHIVE).path).collect()
    # The deleted post leaves nothing but its id.
    assert [(r.id, r.deleted, r.post) for r in newest] == [(DAY, True, None)]


def test_lines_of_files_read_in_blocks_are_numbered(spark, tmp_path):
    rng, folder = random.Random(1), tmp_path / "in"
    sizes = {f"{i}.jsonl": rng.randint(0, 300) for i in range(5)}
    for name, n in sizes.items():
        put(folder, name, [f"{k} " + "x" * rng.randint(0, 80) for k in range(1, n + 1)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 5
        rows = read_line_files(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == sum(sizes.values()) and all(int(r.line.split(" ")[0]) == r.line_no for r in rows)


def test_place_tables_from_a_folder_of_raw_files(spark, tmp_path):
    line = json.dumps({"id": 1, "text": "Hi #there", "geo": None, "place": {"country": "United States", "full_name": "Austin, TX"}, "user": {"followers_count": 4}})
    put(tmp_path / "in", "a/0.jsonl", [line, "{"])
    spark.createDataFrame([("the",)], "term string").write.parquet(f"{tmp_path}/lists/stop_terms.parquet")
    spark.createDataFrame([(1, "com")], "line_no int, rule string").write.parquet(f"{tmp_path}/lists/domain_suffixes.parquet")
    rows = batch.run_from_folder(spark, f"{tmp_path}/lists", f"{tmp_path}/out", json_folder=f"{tmp_path}/in").collect()
    assert {(r.table_name, r.item, r.value) for r in rows} >= {("hashtags", "there", 1.0), ("avgfollowersbycity", None, 4.0)}
