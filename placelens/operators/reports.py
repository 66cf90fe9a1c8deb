"""Report data sets: city profiles, map data sets and state drill-downs.

Look-ups are joins of a whole table of requests against the per-place tables,
answered in one distributed job instead of one query per request.  The
per-place tables have one row per place; when they are small the planner
broadcasts them (AQE checks their size at run time), and beyond that it uses
a shuffle join, with AQE splitting skewed request keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF

NO_DATA = "No Data"


# --- look-ups and profiles -------------------------------------------------

def request_keys(requests: DataFrame) -> DataFrame:
    """(request_id, place) with place = city + ', ' + state as typed."""
    return requests.select("request_id",
                           PF.place_key(F.col("city"), F.col("state")).alias("place"))


def lookup_place(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Whether each requested place key has US posts, matched exactly."""
    known = posts.select("place").distinct().withColumn("_known", F.lit(True))
    return (request_keys(requests).join(known, "place", "left")
            .select("request_id", "place",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("found")))


def city_profiles(requests: DataFrame, metrics: DataFrame, census_city: DataFrame,
                  top_labels: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per request with the place's metrics, census and top domains.

    Unknown places keep typed NULLs.  The three per-place tables are joined on
    the exact key.  ``extra`` names more columns of ``metrics``, which follow the place.
    """
    keys = request_keys(requests)
    out = (keys.join(metrics, "place", "left")
           .join(census_city.select("place", "income", "pop"), "place", "left")
           .join(top_labels.select("place", F.col("labels").alias("top_domains")), "place", "left"))
    return out.select("request_id", "place", *(extra or []), "avg_grade", "income", "pop", "avg_followers",
                      "avg_statuses", "avg_tweet_length", "top_domains")


def labels_from_lists(items: Column, freqs: Column, k: int = 10) -> Column:
    """'item -- freq' strings for the first ``k`` entries of aligned stored lists."""
    return F.zip_with(F.slice(items, 1, k), F.slice(freqs, 1, k),
                      lambda i, f: F.concat(i, F.lit(" -- "), f.cast("string")))


def city_profiles_from_tables(requests: DataFrame, place_tables: DataFrame,
                              census_city: DataFrame, k: int = 10) -> DataFrame:
    """City profiles answered from the stored place tables (the wide view).

    The top domains are the first ``k`` entries of each place's stored,
    already ordered domain list, so nothing is recomputed from posts.
    """
    metrics = place_tables.select(
        "place", "avg_grade", "avg_tweet_length", "avg_followers", "avg_statuses",
        F.when(F.col("domainlist").isNotNull(),
               labels_from_lists(F.col("domainlist"), F.col("domain_freqs"), k)).alias("labels"))
    return city_profiles(requests, metrics.drop("labels"), census_city,
                         metrics.select("place", "labels").where(F.col("labels").isNotNull()))


def two_decimals(x: Column) -> Column:
    """x rounded half up to two decimals, as plain text such as '-2.30'."""
    cents = F.floor(x * F.lit(100) + F.lit(0.5)).cast("long")
    mag = F.abs(cents)
    text = F.concat(F.when(cents < 0, "-").otherwise(""),
                    (mag / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((mag % 100).cast("string"), 2, "0"))
    return F.coalesce(text, F.lit(NO_DATA))


def format_profiles(profiles: DataFrame) -> DataFrame:
    """Display strings for city profiles, 'No Data' for every gap."""
    return profiles.select(
        "request_id",
        F.coalesce(F.col("place"), F.lit(NO_DATA)).alias("place"),
        two_decimals(F.col("avg_grade")).alias("avg_grade"),
        two_decimals(F.col("income")).alias("avg_income"),
        F.coalesce(F.col("pop").cast("string"), F.lit(NO_DATA)).alias("population"),
        two_decimals(F.col("avg_followers")).alias("avg_followers"),
        two_decimals(F.col("avg_statuses")).alias("avg_statuses"),
        two_decimals(F.col("avg_tweet_length")).alias("avg_tweet_length"),
        F.coalesce(F.col("top_domains"), F.array(F.lit(f"{NO_DATA} -- 0"))).alias("domains"))


def compare_with_census(metrics: DataFrame, census_city: DataFrame) -> DataFrame:
    """Post metrics beside census income and population, places on both sides."""
    return metrics.join(census_city.select("place", "income", "pop"), "place", "inner")


def unmatched_places(posts: DataFrame, census_city: DataFrame) -> DataFrame:
    """City places with posts but no census rows, and census places without posts.

    One full outer join of per-place post counts with the census places
    reads each side once.
    """
    counts = posts.groupBy("place").agg(F.count(F.lit(1)).alias("posts"))
    census = census_city.select("place", "pop", F.lit(True).alias("_census"))
    both = counts.join(census, "place", "full")
    posts_only = (F.col("_census").isNull() & PF.is_city(F.col("place")))
    census_only = F.col("posts").isNull()
    return (both.where(posts_only | census_only)
            .select("place",
                    F.when(census_only, "census_only").otherwise("posts_only").alias("side"),
                    "posts",
                    F.when(census_only, F.col("pop")).cast("long").alias("pop")))


# --- map data sets ---------------------------------------------------------

def filter_cities(df: DataFrame, metric: str | None = None) -> DataFrame:
    """Rows whose raw place name looks like 'City, ST' and, if given, whose metric is set."""
    kept = df.where(PF.is_city(F.col("place")))
    return kept.where(F.col(metric).isNotNull()) if metric else kept


def _first(df: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows by name, or all."""
    return df if limit is None else df.orderBy(*df.columns).limit(limit)


def state_income_map(census_state: DataFrame, limit: int | None = None) -> DataFrame:
    """(region, income): 'US-' + the ASCII state code; all states, or the first ``limit``."""
    out = census_state.select(F.concat(F.lit("US-"), PF.ascii_only(F.col("state"))).alias("region"),
                              "income")
    return _first(out, limit)


def city_income_list(census_city: DataFrame, limit: int | None = None) -> DataFrame:
    """(place, income, pop) for every census place, or the first ``limit``, names in ASCII."""
    out = census_city.select(PF.ascii_only(F.col("place")).alias("place"), "income", "pop")
    return _first(out, limit)


def city_grade_map(grades: DataFrame, limit: int | None = None) -> DataFrame:
    """(place, avg_grade) for graded city-shaped places, or the first ``limit``, names in ASCII after the test."""
    kept = filter_cities(grades, "avg_grade")
    out = kept.select(PF.ascii_only(F.col("place")).alias("place"), "avg_grade")
    return _first(out, limit)


def overview_datasets(census_state: DataFrame, census_city: DataFrame,
                      grades: DataFrame) -> DataFrame:
    """The three map data sets as one table (kind, name, value, pop)."""
    states = state_income_map(census_state).select(
        F.lit("state").alias("kind"), F.col("region").alias("name"),
        F.col("income").alias("value"), F.lit(None).cast("long").alias("pop"))
    cities = city_income_list(census_city).select(
        F.lit("city_income").alias("kind"), F.col("place").alias("name"),
        F.col("income").alias("value"), F.col("pop"))
    graded = city_grade_map(grades).select(
        F.lit("city_grade").alias("kind"), F.col("place").alias("name"),
        F.col("avg_grade").alias("value"), F.lit(None).cast("long").alias("pop"))
    return states.unionByName(cities).unionByName(graded)


# --- drill-downs -------------------------------------------------------------

def _place_endings(places: DataFrame) -> DataFrame:
    """Each place with its endings of 0 to 3 characters as join keys."""
    return places.withColumn("_len", F.explode(F.array(*[F.lit(i) for i in range(4)]))) \
        .withColumn("_end", F.expr("substring(place, greatest(length(place) - _len + 1, 1), _len)")) \
        .where(F.length("place") >= F.col("_len"))


def drilldown(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Match each map click with the places whose name ends with its state code.

    The suffix test is turned into an equi-join: every place contributes its
    endings of 0 to 3 characters, and a request with a code of length L joins
    on (L, code).  No cross product is formed.
    """
    code = PF.region_code(F.col("region"))
    req = (requests.select("request_id", code.alias("_end"))
           .where(F.col("_end").isNotNull())
           .withColumn("_len", F.length("_end")))
    return req.join(_place_endings(places), ["_len", "_end"], "inner").drop("_len", "_end")


def state_income_drilldown(requests: DataFrame, city_incomes: DataFrame) -> DataFrame:
    return drilldown(requests, city_incomes).select("request_id", "place", "income", "pop")


def state_grade_drilldown(requests: DataFrame, city_grades: DataFrame) -> DataFrame:
    return drilldown(requests, city_grades).select("request_id", "place", "avg_grade")
