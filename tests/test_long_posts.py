"""Posts of extreme length and lines with stray text give right results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.posts import duplicate_posts
from placelens.operators.text import stop_word_pattern
from placelens.sources.json_lines import classify_lines, parse_post_lines, post_rows
from placelens.sources.store import TableStore


@pytest.mark.parametrize("text, sentences", [
    ("a." + "漢" * 100_000 + " b", 1), ("." * 100_000, 1), ("a. b! " * 3, 6), ("a.漢 b. c", 2)])
def test_sentences_of_long_posts(spark, text, sentences):
    row = spark.createDataFrame([(text,)], "text string").select(PF.sentence_count(F.col("text")).alias("n")).first()
    assert row.n == sentences


def test_terms_between_many_spaces(spark):
    df = spark.createDataFrame([("big" + " " * 100_000 + "dog" + " " * 100_000 + "| . | cat",)], "text string")
    assert df.select(PF.term_chunks(F.col("text"), None).alias("c")).first().c == ["big dog", "cat"]


def test_long_stop_lists_are_used_whole(spark):
    terms = spark.range(50_001).select(F.concat(F.lit("w"), "id").alias("term"))
    pattern = stop_word_pattern(terms)
    assert spark.createDataFrame([("w50000",)], "t string").where(F.col("t").rlike(pattern)).count() == 1


def test_stray_text_makes_a_line_malformed(spark):
    lines = ['{"id": 1}', '{"id": 2}]', '{"id": 3}] x', '{"id": 4} {"id": 5}', '{"id": 6}, {"id": 7}', ' {"id": 8} ']
    rows = classify_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "reason").collect()
    assert {r.line: r.reason for r in rows} == dict(zip(lines, ["post", *["malformed"] * 4, "post"]))


def test_upsert_refuses_other_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1, 2)], "k int, v int"), "t")
    with pytest.raises(ValueError, match="columns"):
        store.upsert(spark.createDataFrame([(1, 2, 3)], "k int, v int, w int"), "t", ["k"])


def test_a_post_may_hold_a_limit_field(spark):
    lines = spark.createDataFrame([("f", 1, '{"id": 5, "limit": 3}'), ("f", 2, '{"limit": 3}')], "file string, line_no long, line string")
    assert [r.id for r in post_rows(parse_post_lines(lines)).collect()] == [5]


def test_duplicate_posts_counts_copies_and_versions(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "a")]
    df = spark.createDataFrame(rows, "id long, collected_at string")
    assert [tuple(r) for r in duplicate_posts(df).collect()] == [(1, 3, 2, "a", "b")]
