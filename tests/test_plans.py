"""Physical plans: no Python in any query, pushed filters, partial top-k."""

from __future__ import annotations

import inspect

import pytest

from placelens.plans import jobs

from .conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
QUERIES = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                 if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES), text


def test_country_filter_reaches_scan(spark):
    text = plan(jobs.place_metrics(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(place.country), IsNull(geo), EqualTo(place.country,United States)" in text


def test_scan_reads_only_needed_fields(spark):
    text = plan(jobs.avg_followers_by_place(spark, tables_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "text" not in scan.split("ReadSchema:")[1]
    assert "entities" not in scan


@pytest.mark.parametrize("name", ["top_keywords_by_place", "top_hashtags_by_place",
                                  "top_domains_by_place", "hourly_top_hashtags",
                                  "trending_hashtags_by_place"])
def test_top_k_limits_before_shuffle(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["place_metrics", "keywords_by_place", "hashtags_by_place",
                                  "domains_by_place", "post_domains", "unmatched_places",
                                  "city_shaped_places", "daily_place_activity",
                                  "state_post_metrics", "dedup_posts",
                                  "trending_hashtags_by_place", "mentions_by_place"])
def test_posts_are_read_once(spark, name):
    # duplicate_posts is left out on purpose: it reads the ids alone first and
    # then only the rows of repeated ids, to count distinct rows exactly.
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan(df)
    scans = [line for line in text.splitlines()
             if "FileScan parquet" in line and "posts.parquet" in line]
    reused = text.count("ReusedExchange")
    assert len(scans) - reused <= 1, text


@pytest.mark.parametrize("name", ["keywords_by_place", "post_terms", "merge_frequencies"])
def test_term_chain_is_built_once(spark, name):
    # A filter inferred from the explode and pushed below the staged
    # projections would rebuild the whole chain; the stop pattern would then
    # appear twice in the plan.
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("(?<![a-z0-9])") == 1


@pytest.mark.parametrize("name", ["post_grades", "post_word_counts"])
def test_counts_list_no_matches(spark, name):
    # Listing every word, vowel run and sentence end of a post only to count them takes most of a load's time.
    assert "regexp_extract_all" not in plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
