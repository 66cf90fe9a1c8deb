"""Per-post text measures against plain Python on many generated texts."""

from __future__ import annotations

import random

import pytest

from placelens.operators import text as TX

from . import brute

# Characters the generated texts are drawn from, odd ones included on purpose.
ALPHABET = (list("abcdeilmnorstuyzAEIOUYLBTH0123456789") + [" "] * 8 + list(".!?,;'#@-_")
            + ["\t", "\n", "\r", "\x0b", "é", "日", "😀", "İ", " "])


def generated_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    texts = ["", "e", "the", "rhythm", "123 456", "Hi.", "Hi!é", "a .é b", "x? y", "...",
             "bee be me we", "table", "candle", "lle", "ye", "Café. Ok"]
    for _ in range(n):
        texts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 60))))
    return texts


def test_grade_and_counts_match_python(spark):
    texts = generated_texts(600)
    df = spark.createDataFrame([(i, "P", t) for i, t in enumerate(texts)] + [(len(texts), "P", None)],
                               "id long, place string, text string")
    grades = {r["id"]: r["grade_tenths"] for r in TX.post_grades(df).collect()}
    words = {r["id"]: r["n_words"] for r in TX.post_word_counts(df).collect()}
    lengths = {r["id"]: r["text_length"] for r in TX.post_lengths(df).collect()}
    for i, t in enumerate(texts):
        assert grades[i] == brute.grade_tenths(t), repr(t)
        ascii_t = brute.ascii_lower(t)
        import re
        assert words[i] == len(re.findall(r"[a-z0-9]+", re.sub(r"[^a-z0-9 \t\r\n]", "", ascii_t))), repr(t)
        assert lengths[i] == len(t.encode("ascii", "ignore")), repr(t)
    n = len(texts)
    assert grades[n] is None and words[n] is None and lengths[n] is None


def test_terms_and_tags_match_python(spark):
    texts = generated_texts(400, seed=11)
    stop_words = ["a", "and", "is", "the", "to", "it"]
    df = spark.createDataFrame([(i, "P", t) for i, t in enumerate(texts)],
                               "id long, place string, text string")
    stop = spark.createDataFrame([(w,) for w in stop_words], "term string")
    got_terms: dict = {}
    for r in TX.post_terms(df, stop).collect():
        got_terms.setdefault(r["id"], {})[r["item"]] = r["freq"]
    got_tags: dict = {}
    for r in TX.post_hashtags(df).collect():
        got_tags.setdefault(r["id"], set()).add(r["tag"])
    for i, t in enumerate(texts):
        assert got_terms.get(i, {}) == dict(brute.post_items(t, set(stop_words))), repr(t)
        assert got_tags.get(i, set()) == brute.post_tags(t), repr(t)


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_domains_match_python_on_generated_hosts(spark, seed):
    from placelens.operators import domains as D
    rng = random.Random(seed)
    labels = ["a", "b", "co", "uk", "com", "www", "ck", "jp", "ne", "x1", "shop", "BLOG"]
    rules = sorted({rng.choice(["", "*.", "!"]) + ".".join(rng.choice(labels[:10]) for _ in range(rng.randint(1, 2)))
                    for _ in range(25)})
    urls = ["http://192.168.1.2/x", "https://printer/", "https://user:pw@A.B.CO.UK:80/x",
            "www..com", "https://.com/", "ftp://a.b.ck"]
    for _ in range(400):
        host = ".".join(rng.choice(labels) for _ in range(rng.randint(1, 5)))
        urls.append(rng.choice(["https://", "http://", "", "HTTP://u@"]) + host
                    + rng.choice(["", "/", "/p?q=1", ":8080/x", "#f"]))
    rule_df = spark.createDataFrame([(i + 1, r) for i, r in enumerate(rules)], "line_no int, rule string")
    posts = spark.createDataFrame([(i, "P", [u]) for i, u in enumerate(urls)],
                                  "id long, place string, urls array<string>")
    got = {r["id"]: r["domain"] for r in D.post_domains(posts, D.suffix_rules(rule_df)).collect()}
    parsed = brute.parse_rules(rules)
    for i, u in enumerate(urls):
        assert got.get(i) == brute.url_domain(u, parsed), (u, rules)
