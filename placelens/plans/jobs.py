"""One entry function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the input tables as
``<name>.parquet``.  Each function reads only the tables it needs and
returns a lazy DataFrame.  Jobs that write tables (the place tables, daily
upserts, ingestion, streams) write under a fresh folder below the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import activity as AC
from placelens.operators import approx as AP
from placelens.operators import authors as AU
from placelens.operators import bursts as BU
from placelens.operators import census as CE
from placelens.operators import deletions as DE
from placelens.operators import domains as D
from placelens.operators import frequencies as FQ
from placelens.operators import intervals as IV
from placelens.operators import metrics as M
from placelens.operators import models as MO
from placelens.operators import nearest as NE
from placelens.operators import phrases as PH
from placelens.operators import place_names as PN
from placelens.operators import posts as P
from placelens.operators import reports as R
from placelens.operators import sequences as SQ
from placelens.operators import text as TX
from placelens.operators import topics as TP
from placelens.plans import batch as B
from placelens.plans import daily as DL
from placelens.session import new_work_dir
from placelens.sources import json_lines as J
from placelens.sources import tables as T
from placelens.sources.store import TableStore, read_latest_version as _read_latest


# --- inputs ------------------------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_posts_table(spark, tables_dir)


def _us(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return P.us_posts(_raw(spark, tables_dir), extra)


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.STOP_TERMS)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.suffix_rules(T.read_table(spark, tables_dir, T.DOMAIN_SUFFIXES))


def _tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.CENSUS_TRACTS)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.POST_LINES)


# --- scans and selections ------------------------------------------------------

def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every collector line under the fixed post schema; bad lines give empty rows."""
    return J.read_posts(_lines(spark, tables_dir))


def ingest_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse post lines into a stored posts table, quarantining every other line."""
    store = TableStore(spark, new_work_dir(spark, "ingest"))
    return J.ingest_to_store(_lines(spark, tables_dir), store)


def purge_deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ingested posts without the deleted ones; return notices and removed rows per deleted post."""
    return DE.ingest_without_deleted(_lines(spark, tables_dir), TableStore(spark, new_work_dir(spark, "purge")))


def bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and files per reason (empty, malformed, notice, not_post, post), to watch ingestion."""
    return J.bad_line_report(_lines(spark, tables_dir))


def us_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysed population: place-only posts tagged with a United States place, flattened."""
    return _us(spark, tables_dir)


def split_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with exact coordinates, with place, country, latitude and longitude."""
    return P.located_posts(_raw(spark, tables_dir))


def linked_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed posts with at least one link, with the link count and the first link."""
    return P.linked_posts(_us(spark, tables_dir))


def duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with copies, distinct versions and collection span."""
    return P.duplicate_posts(_raw(spark, tables_dir))


def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate posts (first collected copy per id) and store the result."""
    store = TableStore(spark, new_work_dir(spark, "dedup"))
    store.write(P.dedup_posts(_raw(spark, tables_dir)), "posts", sort_by=["id"])
    return store.read("posts")


def place_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per place key and country, flagging keys that are not city-shaped or not ASCII."""
    return P.place_key_report(_raw(spark, tables_dir))


# --- per-post text ---------------------------------------------------------------

def ascii_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with non-ASCII characters deleted, and lower-cased: what text metrics read."""
    return TX.ascii_text(_us(spark, tables_dir))


def post_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII length of every analysed post, the basis of the mean post length."""
    return TX.post_lengths(_us(spark, tables_dir))


def post_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every analysed post; a post without words cannot be graded."""
    return TX.post_word_counts(_us(spark, tables_dir))


def post_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flesch-Kincaid grade of every analysed post, in whole tenths and as a number."""
    return TX.post_grades(_us(spark, tables_dir))


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hashtags of every analysed post, split at single spaces."""
    return TX.post_hashtags(_us(spark, tables_dir))


def post_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key phrases and repeated words of every analysed post, with their in-post counts."""
    return TX.post_terms(_us(spark, tables_dir), _stop(spark, tables_dir))


def post_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain label of every linked post's first link, without subdomain or suffix."""
    return D.post_domains(_us(spark, tables_dir), _rules(spark, tables_dir))


def stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list normalised once (trimmed, lower-cased, apostrophes deleted, distinct)."""
    return TX.stop_list(_stop(spark, tables_dir))


def suffix_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw public suffix list as typed rules: plain, wildcard and exception."""
    return _rules(spark, tables_dir)


# --- per-place metrics -------------------------------------------------------------

def avg_grade_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading grade per place, the main metric of the map page."""
    return M.avg_grade_by_place(_us(spark, tables_dir))


def avg_length_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ASCII post length per place."""
    return M.avg_length_by_place(_us(spark, tables_dir))


def avg_followers_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean author follower count per place, one weight per post."""
    return M.avg_followers_by_place(_us(spark, tables_dir))


def avg_statuses_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean author status count per place, one weight per post."""
    return M.avg_statuses_by_place(_us(spark, tables_dir))


def place_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four per-place means from one aggregate."""
    return M.place_metrics(_us(spark, tables_dir))


def state_post_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post metrics pooled per state over its city-shaped places."""
    return M.state_post_metrics(_us(spark, tables_dir))


def city_shaped_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place with the 'City, ST' test, its state code and its post count."""
    return M.city_shaped_places(_us(spark, tables_dir))


# --- frequencies ---------------------------------------------------------------------

def keywords_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each key term or phrase per place, stop entries removed."""
    return FQ.keywords_by_place(_us(spark, tables_dir), _stop(spark, tables_dir))


def remove_stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-place term sums without the items equal to a stop entry."""
    stop = _stop(spark, tables_dir)
    terms = TX.post_terms(_us(spark, tables_dir), stop)
    summed = terms.groupBy("place", "item").agg(F.sum("freq").alias("freq"))
    return TX.remove_stop_terms(summed, stop)


def merge_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tables per UTC collection date, merged by adding counts."""
    posts = _us(spark, tables_dir, ["collected_at"]).withColumn(
        "day", AC.utc_date(F.col("collected_at")))
    daily = FQ.keywords_by(posts, _stop(spark, tables_dir), ["day", "place"])
    return FQ.merge_frequencies(daily)


def hashtags_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per place and hashtag."""
    return FQ.hashtags_by_place(_us(spark, tables_dir))


def domains_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked posts per place and first-link domain."""
    return D.domains_by_place(_us(spark, tables_dir), _rules(spark, tables_dir))


def ranked_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword ranked within its place, skew-safe."""
    return FQ.rank_frequencies(keywords_by_place(spark, tables_dir))


def packed_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per place with its full ordered keyword list and counts."""
    posts = _us(spark, tables_dir)
    packed = FQ.pack_frequencies(FQ.keywords_by_place(posts, _stop(spark, tables_dir)))
    return FQ.fill_empty_places(packed, posts)


def packed_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per place with its full ordered hashtag list and post counts."""
    posts = _us(spark, tables_dir)
    packed = FQ.pack_frequencies(FQ.hashtags_by_place(posts), "hashlist", "freqlist")
    return FQ.fill_empty_places(packed, posts, "hashlist", "freqlist")


def packed_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per linked place with its full ordered domain list and counts."""
    return FQ.pack_frequencies(domains_by_place(spark, tables_dir))


def top_keywords_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent key terms of every place."""
    return FQ.top_k_by_place(keywords_by_place(spark, tables_dir), 10)


def top_hashtags_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of every place."""
    return FQ.top_k_by_place(hashtags_by_place(spark, tables_dir), 10)


def top_domains_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most linked domains of every place."""
    return FQ.top_k_by_place(domains_by_place(spark, tables_dir), 10)


def top_domain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'domain -- count' labels of each place's ten most linked domains."""
    return FQ.label_top_items(top_domains_by_place(spark, tables_dir))


# --- census and reports --------------------------------------------------------------

def census_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-weighted income and total population per census place."""
    return CE.census_by_city(_tracts(spark, tables_dir))


def census_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-weighted income per state of city-shaped census places."""
    return CE.census_by_state(_tracts(spark, tables_dir))


def census_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and state income tables, stored keyed by place and by state."""
    rolled = CE.census_rollup(_tracts(spark, tables_dir))
    store = TableStore(spark, new_work_dir(spark, "census"))
    cities = rolled.where("level = 'city'").select(
        F.col("name").alias("place"), "income", "pop")
    states = rolled.where("level = 'state'").select(F.col("name").alias("state"), "income")
    store.write(cities, "avgincomebycity", sort_by=["place"])
    store.write(states, "avgincomebystate", sort_by=["state"])
    city = store.read("avgincomebycity").select(
        F.lit("city").alias("level"), F.col("place").alias("name"), "income", "pop")
    state_pop = rolled.where("level = 'state'").select(F.col("name").alias("state"), "pop")
    state = (store.read("avgincomebystate").join(state_pop, "state", "left")
             .select(F.lit("state").alias("level"), F.col("state").alias("name"), "income", "pop"))
    return city.unionByName(state)


def lookup_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each look-up request's place key and whether posts exist for it."""
    requests = T.read_table(spark, tables_dir, T.PROFILE_REQUESTS)
    return R.lookup_place(requests, _us(spark, tables_dir))


def city_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every look-up answered with metrics, census values and top domains.

    Only posts of the requested places are graded and counted.
    """
    requests = T.read_table(spark, tables_dir, T.PROFILE_REQUESTS)
    asked = R.request_keys(requests).select("place").distinct()
    posts = _us(spark, tables_dir).join(asked, "place", "left_semi")
    domains = D.domains_by_place(posts, _rules(spark, tables_dir))
    top = FQ.label_top_items(FQ.top_k_by_place(domains, 10))
    return R.city_profiles(requests, M.place_metrics(posts),
                           CE.census_by_city(_tracts(spark, tables_dir)), top)


def formatted_city_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City profiles as display strings, 'No Data' for every gap."""
    return R.format_profiles(city_profiles(spark, tables_dir))


def compare_with_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post metrics beside census income and population, places on both sides."""
    return R.compare_with_census(M.place_metrics(_us(spark, tables_dir)),
                                 CE.census_by_city(_tracts(spark, tables_dir)))


def unmatched_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City places with posts but no census rows, and census places without posts."""
    return R.unmatched_places(_us(spark, tables_dir), CE.census_by_city(_tracts(spark, tables_dir)))


def state_income_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State incomes as map regions ('US-' plus the state code)."""
    return R.state_income_map(CE.census_by_state(_tracts(spark, tables_dir)))


def city_income_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every census place with income and population, names in ASCII."""
    return R.city_income_list(CE.census_by_city(_tracts(spark, tables_dir)))


def city_grade_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded city-shaped places with their mean grade, names in ASCII."""
    return R.city_grade_map(M.avg_grade_by_place(_us(spark, tables_dir)))


def overview_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three map data sets in one table."""
    tracts = _tracts(spark, tables_dir)
    return R.overview_datasets(CE.census_by_state(tracts), CE.census_by_city(tracts),
                               M.avg_grade_by_place(_us(spark, tables_dir)))


def state_income_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each map click, the state's cities with income and population."""
    return R.state_income_drilldown(T.read_table(spark, tables_dir, T.DRILLDOWN_REQUESTS),
                                    city_income_list(spark, tables_dir))


def state_grade_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each map click, the state's graded cities."""
    return R.state_grade_drilldown(T.read_table(spark, tables_dir, T.DRILLDOWN_REQUESTS),
                                   city_grade_map(spark, tables_dir))


def grade_income_correlation_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of city grade and income per state."""
    return MO.grade_income_correlation_by_state(compare_with_census(spark, tables_dir))


def income_from_post_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of city income on the four post metrics, with its R squared."""
    return MO.income_from_post_metrics(compare_with_census(spark, tables_dir))


# --- time-based views ------------------------------------------------------------------

def late_posts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection lag per UTC collection day, to size a stream's lateness allowance."""
    return AC.late_posts_by_day(_raw(spark, tables_dir))


def late_rows_dropped_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged posts per hour of writing, and how many the hourly trending stream drops as too late."""
    return SQ.late_for_window(_raw(spark, tables_dir))


def moves_between_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of city in each author's sequence of posts, per pair of cities."""
    return SQ.moves_between_places(_raw(spark, tables_dir))


def daily_hashtags_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per place, UTC day of writing and hashtag."""
    return AC.daily_hashtags_by_place(_us(spark, tables_dir, ["created_at"]))


def hourly_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most used hashtags of every UTC hour of writing."""
    return AC.hourly_top_hashtags(_us(spark, tables_dir, ["created_at"]))


def daily_place_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, distinct authors and linked posts per place and day of writing."""
    return AC.daily_place_activity(_us(spark, tables_dir, ["created_at", "user.id AS user_id"]))


def mentions_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per place and mentioned account."""
    return AC.mentions_by_place(_us(spark, tables_dir))


def trending_hashtags_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and day, the hashtags that rose most over their last seven days."""
    return AC.trending_hashtags_by_place(_us(spark, tables_dir, ["created_at"]))


def retweet_share_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, retweets and the retweet share per place."""
    return AC.retweet_share_by_place(_us(spark, tables_dir))


def ranked_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag ranked within its place by posts, then tag."""
    return FQ.rank_frequencies(hashtags_by_place(spark, tables_dir))


def language_mix_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per place and language code, with their share of the place."""
    return AC.language_mix_by_place(_us(spark, tables_dir, ["lang"]))


# --- what sets places apart ------------------------------------------------------------

def distinctive_keywords_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten key terms that each place uses most above the average."""
    folder = new_work_dir(spark, "keywords")
    keywords_by_place(spark, tables_dir).write.parquet(folder)
    return TP.distinctive_keywords(spark.read.parquet(folder))


def topic_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean income of the places where each keyword, hashtag and linked domain is used."""
    topics = {"keyword": keywords_by_place(spark, tables_dir), "hashtag": hashtags_by_place(spark, tables_dir),
              "domain": domains_by_place(spark, tables_dir)}
    return TP.topic_incomes(topics, CE.census_by_city(_tracts(spark, tables_dir)))


def residents_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors counted once, in their home city, beside its population."""
    return TP.residents_by_place(_us(spark, tables_dir, ["user.id AS user_id"]), CE.census_by_city(_tracts(spark, tables_dir)))


def located_post_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with exact coordinates per map cell at three zoom levels, with their mean grade."""
    return TP.located_post_map(_raw(spark, tables_dir))


# --- approximate -----------------------------------------------------------------------

def approx_distinct_authors_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per place (HyperLogLog++), with exact post counts."""
    return AP.approx_distinct_authors_by_place(_us(spark, tables_dir, ["user.id AS user_id"]))


def approx_grade_quantiles_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of grade per place."""
    return AP.approx_grade_quantiles_by_place(TX.post_grades(_us(spark, tables_dir)))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most used hashtags over all analysed posts."""
    return AP.approx_top_hashtags(_us(spark, tables_dir))


def approx_followers_median_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-post median follower count per state."""
    return AP.approx_followers_median_by_state(_us(spark, tables_dir))


# --- whole jobs ----------------------------------------------------------------------------

def place_tables_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job into a fresh table store and return the wide view."""
    return B.run_place_tables(_raw(spark, tables_dir), _stop(spark, tables_dir),
                              T.read_table(spark, tables_dir, T.DOMAIN_SUFFIXES),
                              new_work_dir(spark, "place-tables"))


def place_tables_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every collection day into a fresh store; return all entries of each day's seven tables."""
    return DL.load_days(_raw(spark, tables_dir), _stop(spark, tables_dir),
                        T.read_table(spark, tables_dir, T.DOMAIN_SUFFIXES),
                        new_work_dir(spark, "days"))


def upsert_place_tables_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every collection day into a fresh store; return each place's means on its newest day."""
    return DL.newest_metrics(place_tables_by_day(spark, tables_dir))


def place_tables_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job on the collector's raw JSON lines; return every stored entry."""
    return B.run_from_lines(_lines(spark, tables_dir), _stop(spark, tables_dir),
                            T.read_table(spark, tables_dir, T.DOMAIN_SUFFIXES), new_work_dir(spark, "from-lines"))


def stored_city_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every look-up from the stored tables of the daily load, with the day of its figures."""
    days = place_tables_by_day(spark, tables_dir)
    # The stored ranks say which rows can be among the first ten.
    top = FQ.label_top_items(FQ.top_k_by_place(DL.newest_items(days.where("rank <= 10"), B.DOMAINS), 10))
    return R.city_profiles(T.read_table(spark, tables_dir, T.PROFILE_REQUESTS), DL.newest_metrics(days),
                           CE.census_by_city(_tracts(spark, tables_dir)), top, extra=["batch_date"])


def read_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the place metrics, then read the table back as its newest committed version."""
    root = new_work_dir(spark, "versions")
    store = TableStore(spark, root)
    store.write(M.place_metrics(_us(spark, tables_dir)), "place_metrics", sort_by=["place"])
    # A second version from the first one's rows: readers must see the newest.
    store.upsert(store.read("place_metrics"), "place_metrics", ["place"])
    latest = store.latest("place_metrics")
    return _read_latest(spark, f"{root}/place_metrics").withColumn(
        "version", F.lit(latest.number))


def recurring_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases that three or more posts share, with their posts and places."""
    return PH.recurring_phrases(_us(spark, tables_dir), _stop(spark, tables_dir))


def census_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census places with names like those of cities that have posts but no census rows."""
    return PN.census_partners(_us(spark, tables_dir), CE.census_by_city(_tracts(spark, tables_dir)))


def suggested_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A city with posts for every look-up that finds none as typed."""
    return PN.suggested_lookups(T.read_table(spark, tables_dir, T.PROFILE_REQUESTS), _us(spark, tables_dir))


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and strength of the periods in which each hashtag was trending."""
    return BU.hashtag_bursts(_us(spark, tables_dir, ["created_at"]))


def weekly_authors_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily summaries of the authors; return who was active in each place in the week up to every date."""
    store = TableStore(spark, new_work_dir(spark, "author-days"))
    return AU.active_authors(AU.add_author_days(_us(spark, tables_dir, ["created_at", "user.id AS user_id"]), store, "all"))


def place_metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's means with the interval that its authors leave open."""
    return IV.metric_intervals(_us(spark, tables_dir, ["user.id AS user_id"]))


def located_posts_to_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest city for every post with coordinates but without a city."""
    return NE.located_posts_to_cities(_raw(spark, tables_dir))


def posts_placed_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author's home city for every post that says nothing about where it was written."""
    return TP.posts_placed_by_author(_raw(spark, tables_dir))
