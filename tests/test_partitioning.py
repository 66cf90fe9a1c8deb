"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from placelens.operators import domains as D
from placelens.operators import frequencies as FQ
from placelens.operators import metrics as M
from placelens.operators.posts import us_posts
from placelens.sources import tables as T

from .conftest import tables_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark):
    d = tables_dir("odd")
    return (T.read_table(spark, d, T.POSTS), T.read_table(spark, d, T.STOP_TERMS),
            D.suffix_rules(T.read_table(spark, d, T.DOMAIN_SUFFIXES)))


@pytest.mark.parametrize("split,shuffle", [(1, "1"), (3, "5"), (11, "16")])
def test_aggregates_ignore_partitioning(spark, inputs, split, shuffle):
    raw, stop, rules = inputs
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    try:
        posts = us_posts(raw.repartition(split))
        got = (rows(M.place_metrics(posts)), rows(FQ.keywords_by_place(posts, stop)),
               rows(FQ.hashtags_by_place(posts)), rows(D.domains_by_place(posts, rules)),
               rows(FQ.top_k_by_place(FQ.hashtags_by_place(posts), 3)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    base = us_posts(raw)
    want = (rows(M.place_metrics(base)), rows(FQ.keywords_by_place(base, stop)),
            rows(FQ.hashtags_by_place(base)), rows(D.domains_by_place(base, rules)),
            rows(FQ.top_k_by_place(FQ.hashtags_by_place(base), 3)))
    assert got == want
