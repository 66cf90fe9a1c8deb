"""Keyword, hashtag and domain counts equal a plain-Python count over whole tables."""

from __future__ import annotations

import pytest

from placelens.plans import jobs

from . import brute
from .conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def as_dict(df) -> dict:
    return {(r["place"], r["item"]): r["freq"] for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_keywords_by_place(spark, folder):
    d = tables_dir(folder)
    assert as_dict(jobs.keywords_by_place(spark, d)) == brute.keywords_by_place(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_frequencies_equals_whole(spark, folder):
    d = tables_dir(folder)
    assert as_dict(jobs.merge_frequencies(spark, d)) == as_dict(jobs.keywords_by_place(spark, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_hashtags_by_place(spark, folder):
    d = tables_dir(folder)
    assert as_dict(jobs.hashtags_by_place(spark, d)) == brute.hashtags_by_place(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_domains_by_place(spark, folder):
    d = tables_dir(folder)
    assert as_dict(jobs.domains_by_place(spark, d)) == brute.domains_by_place(d)


def test_post_terms_examples(spark):
    from placelens.operators.text import post_terms
    stop = spark.createDataFrame([("is",), ("and",)], "term string")
    posts = spark.createDataFrame(
        [(1, "P", "Big data is big data and big fun"),
         (2, "P", "See https://t.co/x it's ALL good; good good"),
         (3, "P", None), (4, "P", "")],
        "id long, place string, text string")
    got = {(r["id"], r["item"]): r["freq"] for r in post_terms(posts, stop).collect()}
    assert got == {(1, "big data"): 2, (1, "big fun"): 1, (1, "big"): 3,
                   (2, "its all good"): 1, (2, "good good"): 1, (2, "good"): 3}


DOMAIN_CASES = [
    ("http://news.beta.co.uk/x", "beta"),
    ("HTTPS://WWW.Alpha.COM/Path", "alpha"),
    ("https://user:pw@shop.gamma.net:8443/a?b#c", "gamma"),
    ("http://192.168.0.1/admin", "192.168.0.1"),
    ("http://printer/", "printer"),
    ("https://a.b.unknownsuffix/x", "b"),
    ("www.kavumrab.com/pihz6q", "kavumrab"),
    ("https://foo.bar.ck/", "foo"),
    ("https://www.ck/", "www"),
    ("https://co.uk/", None),
    ("https:///nohost", None),
]


@pytest.mark.parametrize("url,domain", DOMAIN_CASES)
def test_domain_cases(spark, url, domain):
    from placelens.operators import domains as D
    rules = D.suffix_rules(spark.createDataFrame(
        [(i, r) for i, r in enumerate(["com", "net", "co.uk", "uk", "*.ck", "!www.ck"])],
        "line_no int, rule string"))
    posts = spark.createDataFrame([(1, "P", [url])], "id long, place string, urls array<string>")
    got = [r["domain"] for r in D.post_domains(posts, rules).collect()]
    assert got == ([domain] if domain else [])
    assert brute.url_domain(url, brute.parse_rules(
        ["com", "net", "co.uk", "uk", "*.ck", "!www.ck"])) == domain


HASHTAG_CASES = [
    ("## #new", {"#", "new"}),
    ("double  spaces #a  #b", {"a", "b"}),
    ("a#b is not a tag", set()),
    ("#Spark #SPARK! #spark", {"spark", "spark!"}),
    ("tab\t#x and #y\n#z", {"y\n#z"}),
    ("#", {""}),
]


@pytest.mark.parametrize("text,tags", HASHTAG_CASES)
def test_hashtag_cases(spark, text, tags):
    from placelens.operators.text import post_hashtags
    posts = spark.createDataFrame([(1, "P", text)], "id long, place string, text string")
    assert {r["tag"] for r in post_hashtags(posts).collect()} == tags == brute.post_tags(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_domains_rows(spark, folder):
    from collections import Counter

    import pyarrow.parquet as pq
    d = tables_dir(folder)
    rules = brute.parse_rules([r["rule"] for r in
                               pq.read_table(f"{d}/domain_suffixes.parquet").to_pylist()])
    want = Counter()
    for r in pq.read_table(f"{d}/posts.parquet").to_pylist():
        p = r["place"]
        if r["geo"] is not None or p is None or p["country"] != "United States" or not p["full_name"]:
            continue
        urls = [u["expanded_url"] if u else None
                for u in ((r["entities"] or {}).get("urls") or [])]
        if urls and urls[0]:
            dom = brute.url_domain(urls[0], rules)
            if dom is not None:
                want[(r["id"], p["full_name"], dom)] += 1
    got = Counter((r["id"], r["place"], r["domain"]) for r in jobs.post_domains(spark, d).collect())
    assert got == want
