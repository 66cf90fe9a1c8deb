"""The corpus operators against brute force and exact round trips.

All texts, pages, numbers and rules here are made up for the tests; some are
odd on purpose: null, empty, repeated or very long.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from placelens.llm.files import TASK_BYTES, spread
from placelens.llm.jaccard import near_duplicates
from placelens.llm.license_scan import scan_licenses
from placelens.llm.maxent import CLASSES, SUBCLASSES, Model, score_texts
from placelens.llm.packing import hilbert_keys, pack_documents
from placelens.llm.pseudonyms import is_card, pseudonymize
from placelens.llm.quality import binomial_tail, judge_quality
from placelens.llm.tiling import benchmark_leaks
from placelens.llm.token_files import scan_token_files
from placelens.llm.url_rules import judge_urls
from placelens.llm.warc import assemble_captures, read_warc, write_warc

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i % 397] + "x" * (i % 3) for i in range(30_000))
TEXTS = {1: " ".join(WORDS[:100]), 2: " ".join(WORDS[:100]).upper(), 3: " ".join([*WORDS[:95], "new", "words", "here"]),
         4: " ".join(WORDS[200:300]), 5: None, 6: "", 7: " \n\t", 8: "one two", 9: "one  TWO", 10: LONG, 11: LONG + " end", 12: "é É ß"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, v, "x", 0, "en") for k, v in TEXTS.items()]
    # Further columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, lang string")


def words(text):
    return [w.lower() if w.isascii() else w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def test_near_duplicates_match_brute_force(spark, docs):
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for k, t in TEXTS.items()}
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), least[k]) for k in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_shuffle_texts_and_sets_once(spark, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **more):
        plans[os.path.basename(path)] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **more)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # Made-up rows: one that comes three times, and the same id with other texts, one of them with an equal set.
    more = [(1, TEXTS[1]), (1, TEXTS[1]), (1, TEXTS[1].title()), (1, TEXTS[4]), (None, TEXTS[1])]
    rows = spark.createDataFrame([*TEXTS.items(), *more], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(rows).collect())
    assert (got[1, 96, 1], got[2, 96, 1], got[4, 96, 1], got[None, 96, None]) == (5, 1, 1, 1)
    # Texts meet the suspects in one shuffle, and the first search deals out the sets in one.
    assert plans["sets"].count("Exchange hashpartitioning") == 2
    assert plans["centre-links"].count("Exchange hashpartitioning") == 1


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, end_id=2, length=512).withColumn("ids_crc32", F.crc32("ids")).collect()
    for k, text in TEXTS.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for p in sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[at:at + p.length]
            at += p.length
        assert at == len(ids)
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id, p.sequence_length] += p.length
    assert all(length == n and n & (n - 1) == 0 for (_, length), n in filled.items())


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_scores_match_counts_and_model_beats_them(spark):
    # Made-up text in which every word decides the next one.
    rows = [(i, " ".join(WORDS[(i + 7 * j) % 50] for j in range(60))) for i in range(300)] + [(900, None), (901, "unseen")]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2).collect()
    counts = Counter(w for k, t in rows if k % 7 != 2 for w in [*words(t), None])
    total = sum(counts.values())
    texts = dict(rows)
    for s in scores:
        tokens = [*words(texts[s.doc_id]), None]
        assert (s.n_tokens, s.n_known, s.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert s.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
    held_out = [s for s in scores if s.doc_id % 7 == 2]
    assert sum(s.score for s in held_out) > sum(s.base_score for s in held_out)


def test_model_learns_from_every_token_of_a_step():
    rng = np.random.default_rng(1)
    features, cells = rng.integers(0, 2 ** 64, (20, 2), np.uint64)[rng.integers(0, 20, 500)], rng.integers(0, CLASSES * SUBCLASSES, 500)
    one, other = Model(), Model()
    one.log_probabilities(features, cells, learn=True)
    other.log_probabilities(features[::-1], cells[::-1], learn=True)
    assert np.allclose(one.weights, other.weights, atol=1e-5)
    assert one.seen.sum() == 5 * 500
    assert one.log_probabilities(features, cells).sum() > Model().log_probabilities(features, cells).sum()


def test_reordered_benchmark_items_are_found(spark):
    item = WORDS[:60]
    rows = [(1, " ".join([*WORDS[100:150], *item[30:], "between", *item[:30], "after"])), (2, " ".join(WORDS[55:200])), (3, None), (4, LONG)]
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows[:3], "doc_id long, text string"), items, block_bytes=100).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found] == [(1, 7, 1.0, 2)]


def test_license_notices(spark):
    rows = [(1, "Code.\nReleased under the MIT License. MIT license"), (2, "licensed under CC BY-NC 4.0!"), (3, None), (4, "submit license")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].labels) == (2, 4, 6, "mit", "mit,mit-notice")
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "cc-by-nc-4.0", 1.0)
    assert (got[3].n_words, got[3].labels, got[4].labels, got[4].score) == (0, "", "", 0.0)


def test_quality_verdicts(spark):
    good = " ".join(WORDS[:50])
    rows = [(i, good, "en") for i in range(900)] + [(1000 + i, good.replace(" ", "### "), "en") for i in range(100)]
    rows += [(2000, "too short", None), (2001, " ".join(WORDS[:10] * 5), "en"), (2002, None, "en")]
    labels = spark.createDataFrame([(r[0], int(r[0] < 900)) for r in rows[:1000]] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert {k for k, r in judged.items() if r.kept} == set(range(900))
    assert {k for k, r in judged.items() if r.base_failed} == {2000, 2001, 2002}
    assert (judged[2001].n_repeat_words, judged[1000].n_symbols, judged[2002].n_words) == (50, 147, 0)


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.3), (3, 40, 0.2), (20, 3000, 0.0125), (9, 10, 0.5)])
def test_binomial_tail(spark, k, n, p):
    exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
    assert spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), p)).first()[0] == pytest.approx(exact, rel=1e-7)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("a.com", "/x/y/", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://b.a.com/x/1", "http://A.com/x/y/2?q", "http://a.com/z", "http://ba.com/x/1", "http://a.com", "no url", None, "http://b.a.com/x/1"]
    pages = spark.createDataFrame(list(zip([*range(7), 0], urls)), "page_id long, url string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules, default="block").collect())
    assert got == [(0, "a.com/x/", "block")] * 2 + [(1, "a.com/x/y/", "allow"), (2, "com/", "allow"), (3, "com/", "allow"),
                                                   (4, None, "block"), (5, None, "block"), (6, None, "block")]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["call (212) 555-0100 or 212-555-0100", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "born 2000-02-29 not 2001-02-30",
             "jo.doe7@example.com 10.0.0.255 078-05-1120", "", None, "plain 12 words 3.5"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonymize(df, "k").orderBy("doc_id").collect()]
    a, b = re.findall(r"\(?\d{3}\)?[ -]\d{3}-\d{4}", out[0])
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "2125550100"
    card = re.sub(r"\D", "", out[1].split(",")[0])
    assert card != "4111111111111111" and spark.range(1).select(is_card(F.lit(card))).first()[0] and out[1].endswith("4111 1111 1111 1112")
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d not 2001-02-30", out[2]) and "2000-02-29" not in out[2]
    assert re.fullmatch(r"[a-z]{2}\.[a-z]{3}\d@example\.com \d+\.\d+\.\d+\.\d+ \d{3}-\d\d-\d{4}", out[3]) and "doe" not in out[3]
    assert out[4:] == ["", None, "plain 12 words 3.5"]


def test_phone_numbers_with_any_area_code(spark):
    # Made-up phone numbers.
    texts = ["+1 (017) 555-7713", "017-555-7713", "(123) 055-0100", "1 212 555 0100"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonymize(df, "k").orderBy("doc_id").collect()]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(texts, out))
    assert re.sub(r"\D", "", out[0]) == "1" + re.sub(r"\D", "", out[1])
    assert re.fullmatch(r"\+1 \([01]\d\d\) [2-9].*", out[0]) and re.fullmatch(r"1 [2-9]\d\d [2-9].*", out[3])


def test_card_numbers_beside_other_numbers(spark):
    # Made-up text around card numbers that are reserved for tests.
    texts = ["4111 1111 1111 1111 123", "12 4111111111111111", "2026 4111 1111 1111 1111", "12 26 4111-1111-1111-1111-123 9",
             "4111 1111 1111 1111 12th", "3782 822463 10005 1234", "5500 0000 0000 0004 4111 1111 1111 1111", "12345678 2000-02-29"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonymize(df, "k").orderBy("doc_id").collect()]
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(texts, out))
    assert not re.search("4111|1111 1111|822463|0000 0000|2000-02-29", " ".join(out))
    assert out[2].startswith("2026 ") and out[4].endswith(" 12th") and out[7].startswith("12345678 ")
    new = re.sub(r"\D", "", out[4][:19])
    assert all(new in re.sub("[ -]", "", out[k]) for k in (2, 3, 6))


def test_token_files_across_blocks(spark, tmp_path):
    data = [np.array([5, 6, 9, 9, 7, 1, 2, 3, 4, 5, 6, 7, 9, 8], "<u2"), np.array([9], "<u2"), np.empty(0, "<u2")]
    for k, tokens in enumerate(data):
        tokens.tofile(tmp_path / f"{k}.bin")
    for block in (1, 3, 100):
        spans = scan_token_files(spark, str(tmp_path), separator=9, block_tokens=block).collect()
        assert sorted((r.path[-5], r.number, r.start, r.n_tokens, r.closed) for r in spans) == [
            ("0", 0, 0, 2, True), ("0", 1, 3, 0, True), ("0", 2, 4, 8, True), ("0", 3, 13, 1, False), ("1", 0, 0, 0, True)]


def test_archives_round_trip(spark, tmp_path):
    def record(kind, record_id, to=None, block=b"", content="application/http"):
        return ([("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Concurrent-To", to), ("Content-Type", content)], block)

    page = b"HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n\x00\xff"
    rows = [record("response", "c1", block=page), record("request", "q1", "c1", b"GET / HTTP/1.1\r\n\r\n"),
            record("metadata", "m1", "q1", b"a: b", "application/warc-fields"), record("response", "c2"), record("request", "q3", "gone")]
    df = spark.createDataFrame(rows, "headers array<struct<name string, value string>>, block binary")
    assert write_warc(df, f"{tmp_path}/w") == 5
    got = {r.record_id: r for r in assemble_captures(read_warc(spark, f"{tmp_path}/w")).collect()}
    assert set(got) == {"c1", "c2"} and bytes(got["c1"].payload) == page[19:] and got["c1"].payload_bytes == 14
    assert got["c1"].request.record_id == "q1" and [m.record_id for m in got["c1"].metadata] == ["m1"]
    assert got["c2"].request is None and got["c2"].metadata == []


def test_files_are_read_by_many_tasks(spark, tmp_path):
    record = ([("WARC-Type", "response"), ("WARC-Record-ID", "c")], b"text")
    records = spark.createDataFrame([record] * 16, "headers array<struct<name: string, value: string>>, block binary")
    write_warc(records.repartition(16), f"{tmp_path}/w")
    tasks = lambda frame: frame.select(F.spark_partition_id().alias("task")).distinct().count()
    # As many as there are slots, also with adaptive execution, which would merge such small rows.
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert tasks(read_warc(spark, f"{tmp_path}/w")) == spark.sparkContext.defaultParallelism == 4
    assert tasks(spread(spark.range(400), F.lit(TASK_BYTES // 10))) == 40
    assert tasks(spread(spark.range(2), F.lit(1))) == 2 and spread(spark.range(0), F.lit(1)).count() == 0
