"""Whole batch jobs: the place tables from collected posts, and daily upserts.

``run_place_tables`` is the main job: it reads the posts once, derives every
per-post measure in one projection, keeps that narrow projection persisted
(Spark recomputes a lost block from the scan), and computes all per-place
tables from it.  The seven keyed tables are upserted into a versioned
``TableStore``, so a rerun replaces matching places, keeps the others, and a
reader never sees a half-written version.

``run_from_lines`` does the same from the collector's raw JSON lines.  The
day-by-day form is in ``placelens.plans.daily``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators import domains as D
from placelens.operators import frequencies as FQ
from placelens.operators import metrics as M
from placelens.operators import text as TX
from placelens.operators.posts import US, us_posts
from placelens.sources import json_lines as J
from placelens.sources.store import TableStore

#: Names of the stored tables and their value columns.
METRIC_TABLES = {
    "avggradebycity": "avg_grade",
    "avgtweetlengthbycity": "avg_tweet_length",
    "avgfollowersbycity": "avg_followers",
    "avgstatusesbycity": "avg_statuses",
}
KEYWORDS = "keywords"
HASHTAGS = "hashtags"
DOMAINS = "domainsbycity"
ALL_TABLES = [*METRIC_TABLES, KEYWORDS, HASHTAGS, DOMAINS]
PLACE_METRICS = "place_metrics"

WIDE_COLUMNS = ["place", "avg_grade", "avg_tweet_length", "avg_followers", "avg_statuses",
                "wordlist", "keyword_freqs", "hashlist", "hashtag_freqs",
                "domainlist", "domain_freqs"]


def measured_posts(raw: DataFrame, stop_pattern: str | None,
                   keep: list[str] | None = None) -> DataFrame:
    """US posts reduced to what the place tables need, derived in one projection.

    ``keep`` names extra columns of ``raw`` to carry along.
    """
    posts = us_posts(raw, keep)
    lower = PF.ascii_lower(F.col("text"))
    host = PF.url_host(PF.first_url(F.col("urls")))
    measured = posts.select(
        *(keep or []), "place", "followers_count", "statuses_count", "text",
        PF.text_length(F.col("text")).alias("text_length"),
        PF.hashtags(lower).alias("tags"),
        F.when(F.size("urls") > 0, host).alias("host"))
    return TX.with_terms(TX.with_grade(measured), stop_pattern).drop("text")


def _pack(freq: DataFrame, list_name: str, keys: list[str], page_size: int | None) -> DataFrame:
    if page_size:
        return FQ.pack_frequencies_paged(freq, page_size, list_name, "freqlist")
    return FQ.pack_frequencies(freq, list_name, "freqlist", keys)


def _fill(packed: DataFrame, places: DataFrame, list_name: str, keys: list[str],
          page_size: int | None) -> DataFrame:
    """Give places without items the lists [''] and [0] (as page 1 when paged)."""
    if not page_size:
        return FQ.fill_empty_places(packed, places, list_name, "freqlist", keys)
    empty = (places.select("place").distinct()
             .join(packed.select("place"), "place", "left_anti")
             .select("place", F.lit(1).alias("page"), F.array(F.lit("")).alias(list_name),
                     F.array(F.lit(0).cast("long")).alias("freqlist")))
    return packed.unionByName(empty)


def place_tables(measured: DataFrame, stop_terms: DataFrame, rules: DataFrame,
                 keys: list[str] | None = None, page_size: int | None = None) -> dict[str, DataFrame]:
    """Every per-place table from measured posts (see ``measured_posts``).

    ``keys`` groups by more than the place, e.g. ``["day", "place"]`` to get
    every day's tables from one pass.  ``page_size`` stores the keyword,
    hashtag and domain lists as pages of at most that many items, one row per
    (place, page), so no stored row grows with a place's vocabulary.
    """
    keys = keys or ["place"]
    if page_size and keys != ["place"]:
        raise ValueError("paged lists are keyed by place only")
    places = measured.select(*keys)
    metrics = M.place_partials(measured, keys).select(*keys, *M.means_from_partials())

    term_rows = TX.explode_items(measured.select(*keys, "terms"), "terms")
    kw = (term_rows.groupBy(*keys, F.col("t.item").alias("item"))
          .agg(F.sum("t.freq").alias("freq")))
    kw = TX.remove_stop_terms(kw, stop_terms)
    keywords = _fill(_pack(kw, "wordlist", keys, page_size), places, "wordlist", keys, page_size)

    tag_rows = measured.select(*keys, F.explode("tags").alias("item"))
    tags = tag_rows.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("freq"))
    hashtags = _fill(_pack(tags, "hashlist", keys, page_size), places, "hashlist", keys, page_size)

    per_host = (measured.where(F.col("host").isNotNull() & (F.col("host") != ""))
                .groupBy(*keys, "host").agg(F.count(F.lit(1)).alias("n")))
    dom = (D.resolve_domains(per_host, rules)
           .groupBy(*keys, F.col("domain").alias("item")).agg(F.sum("n").alias("freq")))
    domains = _pack(dom, "wordlist", keys, page_size)

    out = {name: metrics.select(*keys, col) for name, col in METRIC_TABLES.items()}
    out.update({KEYWORDS: keywords, HASHTAGS: hashtags, DOMAINS: domains,
                PLACE_METRICS: metrics})
    return out


def wide_place_tables(tables: dict[str, DataFrame], keys: list[str] | None = None) -> DataFrame:
    """The seven tables side by side, one row per place with metrics."""
    keys = keys or ["place"]
    kw = tables[KEYWORDS].select(*keys, "wordlist", F.col("freqlist").alias("keyword_freqs"))
    ht = tables[HASHTAGS].select(*keys, "hashlist", F.col("freqlist").alias("hashtag_freqs"))
    dm = tables[DOMAINS].select(*keys, F.col("wordlist").alias("domainlist"),
                                F.col("freqlist").alias("domain_freqs"))
    if PLACE_METRICS in tables:
        wide = tables[PLACE_METRICS].select(*keys, *M.METRIC_COLUMNS)
    else:
        wide = tables["avggradebycity"]
        for name in ["avgtweetlengthbycity", "avgfollowersbycity", "avgstatusesbycity"]:
            wide = wide.join(tables[name], keys, "full")
    wide = wide.join(kw, keys, "left").join(ht, keys, "left").join(dm, keys, "left")
    return wide.select(*keys, *WIDE_COLUMNS[1:])


def _write_all(store: TableStore, tables: dict[str, DataFrame], names: list[str],
               tag: str | None) -> None:
    # The writes are independent jobs; submitting them together lets Spark
    # run them side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = [pool.submit(store.upsert, tables[n], n, ["place"], tag) for n in names]
        for f in futures:
            f.result()


def run_place_tables(raw: DataFrame, stop_terms: DataFrame, suffix_lines: DataFrame,
                     out_dir: str, page_size: int | None = None) -> DataFrame:
    """The batch job: posts in, seven keyed tables out, the wide view returned.

    ``raw`` holds nested posts, ``suffix_lines`` the raw public suffix list,
    and ``out_dir`` is the table store's root on shared storage.  The posts
    are scanned once: the narrow measured projection is persisted for the
    four aggregations that read it.  With ``page_size`` the three list tables
    are stored as (place, page) rows and the stored metric table is returned
    instead of the wide view.
    """
    spark = raw.sparkSession
    rules = D.suffix_rules(suffix_lines)
    measured = measured_posts(raw, TX.stop_word_pattern(stop_terms)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        # Fill the cache once before the table jobs start side by side, so they
        # do not each compute the same partitions.
        measured.count()
        tables = place_tables(measured, stop_terms, rules, page_size=page_size)
        store = TableStore(spark, out_dir)
        _write_all(store, tables, ALL_TABLES, None)
    finally:
        measured.unpersist()
    if page_size:
        return wide_place_tables_metrics(spark, out_dir)
    return read_place_tables(spark, out_dir)


def wide_place_tables_metrics(spark, out_dir: str) -> DataFrame:
    """The four stored metric tables side by side, one row per place."""
    store = TableStore(spark, out_dir)
    wide = store.read("avggradebycity")
    for name in ["avgtweetlengthbycity", "avgfollowersbycity", "avgstatusesbycity"]:
        wide = wide.join(store.read(name), "place", "full")
    return wide.select("place", *M.METRIC_COLUMNS)


def read_place_tables(spark, out_dir: str) -> DataFrame:
    """The wide view over the newest committed version of each stored table."""
    store = TableStore(spark, out_dir)
    return wide_place_tables({name: store.read(name) for name in ALL_TABLES})


# --- from the collector's lines ---------------------------------------------------

def run_from_lines(lines: DataFrame, stop_terms: DataFrame, suffix_lines: DataFrame, out_dir: str) -> DataFrame:
    """The batch job on raw JSON lines: posts and quarantined lines are stored, then the seven tables.

    Lists are stored one item a row with its rank, so no row or task holds a
    whole place.  A rerun replaces the places it has and keeps the others.
    Returns all entries as (``table_name``, ``place``, ``rank``, ``item``,
    ``value``).  A place without keywords or hashtags has one empty entry.
    """
    store = TableStore(lines.sparkSession, out_dir)
    posts = (J.ingest_to_store(lines, store)
             .where(~F.col("has_geo") & (F.col("place_country") == US) & F.col("place_full_name").isNotNull())
             .select("id", F.col("place_full_name").alias("place"), "text", "followers_count", "statuses_count", "urls"))
    store.upsert(M.place_metrics(posts), PLACE_METRICS, ["place"])
    metrics = store.read(PLACE_METRICS)
    for name, column in METRIC_TABLES.items():
        store.upsert(metrics.select("place", column), name, ["place"], keep_input=False)
    places = posts.select("place").distinct()
    for name, freq in [(KEYWORDS, FQ.keywords_by_place(posts, stop_terms)), (HASHTAGS, FQ.hashtags_by_place(posts)),
                       (DOMAINS, D.domains_by_place(posts, D.suffix_rules(suffix_lines)))]:
        ranked = FQ.rank_frequencies(freq)
        if name != DOMAINS:
            empty = places.join(ranked.select("place"), "place", "left_anti").select(
                "place", F.lit("").alias("item"), F.lit(0).cast("long").alias("freq"), F.lit(1).alias("rank"))
            ranked = ranked.unionByName(empty)
        store.upsert(ranked, name, ["place"])
    entry = lambda name, rank, item, value: store.read(name).select(
        F.lit(name).alias("table_name"), "place", rank.alias("rank"), item.cast("string").alias("item"), value.cast("double").alias("value"))
    tables = [entry(name, F.lit(0), F.lit(None), F.col(column)) for name, column in METRIC_TABLES.items()]
    tables += [entry(name, F.col("rank"), F.col("item"), F.col("freq")) for name in (KEYWORDS, HASHTAGS, DOMAINS)]
    return reduce(DataFrame.unionByName, tables)


def run_from_folder(spark, tables_dir: str, out_dir: str, daily: bool = False,
                    page_size: int | None = None, json_folder: str | None = None) -> DataFrame:
    """Run the batch job (or the daily load) on a folder of input tables.

    ``tables_dir`` holds ``posts``, ``stop_terms`` and ``domain_suffixes`` as
    Parquet; ``out_dir`` is the table store's root on shared storage.  With
    ``json_folder``, the posts come from the collector's ``.jsonl`` files there.
    """
    from placelens.plans.daily import load_days
    from placelens.sources import tables as T

    stop = T.read_table(spark, tables_dir, T.STOP_TERMS)
    suffixes = T.read_table(spark, tables_dir, T.DOMAIN_SUFFIXES)
    if json_folder:
        return run_from_lines(J.read_line_files(spark, json_folder), stop, suffixes, out_dir)
    raw = T.read_posts_table(spark, tables_dir)
    if daily:
        return load_days(raw, stop, suffixes, out_dir)
    return run_place_tables(raw, stop, suffixes, out_dir, page_size=page_size)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``spark-submit placelens/plans/batch.py TABLES_DIR OUT_DIR [--daily]
    [--page-size N] [--json FOLDER]``."""
    import argparse

    from placelens.session import get_session

    parser = argparse.ArgumentParser(description="Compute and store the per-place tables.")
    parser.add_argument("tables_dir", help="folder with posts, stop_terms and domain_suffixes")
    parser.add_argument("out_dir", help="table store root on shared storage")
    parser.add_argument("--daily", action="store_true",
                        help="keep the tables of every collection day, and load only days with new posts")
    parser.add_argument("--page-size", type=int, default=None,
                        help="store the list tables as (place, page) rows of at most N items")
    parser.add_argument("--json", help="take the posts from the collector's .jsonl files in this folder")
    args = parser.parse_args(argv)
    spark = get_session("placelens-place-tables")
    result = run_from_folder(spark, args.tables_dir, args.out_dir, args.daily, args.page_size, args.json)
    print(f"stored tables for {result.select('place').distinct().count()} places under {args.out_dir}")


if __name__ == "__main__":
    main()
