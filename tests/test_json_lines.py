"""Collector JSON lines: classification and parsing against Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from placelens.sources import json_lines as J
from placelens.sources.tables import POST_LINES, read_table

from .conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]
INT64 = range(-(2**63), 2**63)


def reason(line: str) -> str:
    if line.strip(" \t\r\n\x0b\x0c") == "":
        return "empty"
    try:
        doc = json.loads(line, object_pairs_hook=_no_duplicates)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    if "delete" in doc or "limit" in doc:
        return "notice"
    v = doc.get("id")
    if isinstance(v, int) and not isinstance(v, bool) and v in INT64:
        return "post"
    return "not_post"


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _count(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if v in INT64 else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) and int(v) in INT64:
        return int(v)
    return None


def parse(line: str) -> dict:
    d = json.loads(line)
    try:
        created = dt.datetime.strptime(d.get("created_at"), "%a %b %d %H:%M:%S %z %Y")
        created = created.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        created = None
    place = d.get("place") if isinstance(d.get("place"), dict) else {}
    user = d.get("user") if isinstance(d.get("user"), dict) else {}
    ents = d.get("entities") if isinstance(d.get("entities"), dict) else {}
    urls = ents.get("urls") or []
    return {"id": d["id"], "created_at": created, "text": d.get("text"),
            "has_geo": d.get("geo") is not None,
            "place_full_name": place.get("full_name"), "place_country": place.get("country"),
            "followers_count": _count(user.get("followers_count")),
            "statuses_count": _count(user.get("statuses_count")),
            "urls": [u.get("expanded_url") if isinstance(u, dict) else None for u in urls]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_bad_line_report(spark, folder):
    d = tables_dir(folder)
    rows = pq.read_table(f"{d}/post_lines.parquet").to_pylist()
    lines = Counter(reason(r["line"]) for r in rows)
    files: dict[str, set] = {}
    for r in rows:
        files.setdefault(reason(r["line"]), set()).add(r["file"])
    got = {r["reason"]: (r["lines"], r["files"])
           for r in J.bad_line_report(read_table(spark, d, POST_LINES)).collect()}
    assert got == {k: (n, len(files[k])) for k, n in lines.items()}
    assert sum(n for n, _ in got.values()) == len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_matches_python_parse(spark, folder):
    d = tables_dir(folder)
    rows = pq.read_table(f"{d}/post_lines.parquet").to_pylist()
    expected = {(r["file"], r["line_no"]): parse(r["line"]) for r in rows
                if reason(r["line"]) == "post"}
    got = {}
    for r in J.ingest_post_lines(read_table(spark, d, POST_LINES)).collect():
        row = r.asDict()
        key = (row.pop("file"), row.pop("line_no"))
        if row["created_at"] is not None:
            row["created_at"] = row["created_at"].replace(tzinfo=None)
        got[key] = row
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key] == want, key


def test_reasons_of_odd_lines(spark):
    # Made-up collector lines covering every reason.
    lines = ['{"id": 1, "text": "ok"}', '', '   ', '{"id": 2, "text": "cut', '{"id": 3} trailing',
             '{"id": 4}{"id": 5}', '[1, 2]', '"text"', '{"delete": {"status": {"id": 6}}}',
             '{"limit": {"track": 3}}', '{"id": "7"}', '{"id": 8.5}', '{"text": "no id"}']
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                               "file string, line_no long, line string")
    got = [r["reason"] for r in J.classify_lines(df).orderBy("line_no").collect()]
    assert got == ["post", "empty", "empty", "malformed", "malformed", "malformed", "malformed",
                   "malformed", "notice", "notice", "not_post", "not_post", "not_post"]
    assert got == [reason(l) for l in lines]
    read = J.read_posts(df).orderBy("line_no").collect()
    assert [r["id"] for r in read] == [1] + [None] * 12
    assert read[0]["urls"] == [] and read[3]["urls"] is None


def test_counts_written_as_strings(spark):
    # Made-up post lines with counts in odd forms.
    lines = ['{"id": 1, "user": {"followers_count": "12", "statuses_count": 7}}',
             '{"id": 2, "user": {"followers_count": "1.5", "statuses_count": 2.0}}',
             '{"id": 3, "user": {"followers_count": "x", "statuses_count": null}}']
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                               "file string, line_no long, line string")
    got = [(r["followers_count"], r["statuses_count"])
           for r in J.ingest_post_lines(df).orderBy("line_no").collect()]
    assert got == [(12, 7), (None, None), (None, None)]


def test_ingest_to_store_keeps_every_line(spark):
    import tempfile

    from placelens.sources.store import TableStore
    d = tables_dir("odd")
    lines = read_table(spark, d, POST_LINES)
    store = TableStore(spark, tempfile.mkdtemp(prefix="ingest-"))
    posts = J.ingest_to_store(lines, store)
    quarantine = store.read("quarantine")
    assert posts.count() + quarantine.count() == lines.count()
    assert quarantine.where("reason = 'post'").count() == 0
    keys = {(r["file"], r["line_no"]) for r in posts.select("file", "line_no").collect()}
    keys |= {(r["file"], r["line_no"]) for r in quarantine.select("file", "line_no").collect()}
    assert len(keys) == lines.count()
    # A rerun writes the same rows again.
    again = J.ingest_to_store(lines, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, posts.collect()))
