"""Selecting and flattening posts.

The analysed population is every post without exact coordinates that is
tagged with a United States place.  All selections are plain Column
predicates on nested fields, so Parquet scans prune to the fields used and
receive the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions import has_non_ascii, is_city

US = "United States"

US_POST_COLUMNS = ["id", "place", "text", "followers_count", "statuses_count", "urls"]


def split_by_geo(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts with exact coordinates, posts without them); every row in one part."""
    return raw.where(F.col("geo").isNotNull()), raw.where(F.col("geo").isNull())


def located_posts(raw: DataFrame) -> DataFrame:
    """Posts that carry exact coordinates, with place, country, lat and lon."""
    with_geo, _ = split_by_geo(raw)
    coords = F.col("geo.coordinates")
    return with_geo.select(
        "id",
        F.col("place.full_name").alias("place"),
        F.col("place.country").alias("country"),
        F.get(coords, 0).alias("lat"),
        F.get(coords, 1).alias("lon"))


def filter_country(raw: DataFrame, country: str = US) -> DataFrame:
    """Exact, case-sensitive match on the place's country; NULL places drop."""
    return raw.where(F.col("place.country") == country)


def us_posts(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Place-only US posts, flattened for the metrics.

    Keeps rows with NULL ``geo``, ``place.country == 'United States'`` and a
    non-NULL ``place.full_name``; repeated rows are kept.  ``urls`` is the
    list of expanded URLs in order (NULL elements kept, empty when missing).
    ``extra`` adds more columns, given as SQL expressions over ``raw``.
    """
    _, place_only = split_by_geo(raw)
    us = filter_country(place_only).where(F.col("place.full_name").isNotNull())
    urls = F.coalesce(F.transform(F.col("entities.urls"), lambda u: u["expanded_url"]),
                      F.array().cast("array<string>"))
    cols = [
        F.col("id"),
        F.col("place.full_name").alias("place"),
        F.col("text"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.statuses_count").alias("statuses_count"),
        urls.alias("urls"),
    ]
    return us.select(*cols, *[F.expr(e) for e in (extra or [])])


def linked_posts(posts: DataFrame) -> DataFrame:
    """US posts with at least one link element, with the count and the first one."""
    return (posts.where(F.size("urls") > 0)
            .select("id", "place", F.size("urls").alias("url_count"),
                    F.get(F.col("urls"), 0).alias("first_url")))


def dedup_posts(raw: DataFrame) -> DataFrame:
    """One row per post id: the copy collected first.

    ``min_by`` is an ordinary aggregate, so Spark reduces copies map-side
    before the shuffle on ``id`` and never sorts whole partitions.
    """
    row = F.struct(
        F.col("created_at"), F.col("collected_at"),
        F.col("place.full_name").alias("place"), F.col("place.country").alias("country"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.statuses_count").alias("statuses_count"), F.col("text"))
    first = (raw.where(F.col("id").isNotNull())
             .groupBy("id").agg(F.min_by(row, F.col("collected_at")).alias("r")))
    return first.select("id", "r.*")


def duplicate_posts(raw: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct versions, first and last collection.

    Rows that agree in ``id`` and ``collected_at`` are copies of each other, so
    only these two columns are read.
    """
    versions = raw.where(F.col("id").isNotNull()).groupBy("id", "collected_at").agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("collected_at").alias("first_collected"), F.max("collected_at").alias("last_collected"))
            .where(F.col("copies") >= 2))



def place_key_report(raw: DataFrame) -> DataFrame:
    """Rows per (full_name, country) of all posts with a place, with key tests."""
    named = raw.where(F.col("place").isNotNull()).select(
        F.col("place.full_name").alias("full_name"), F.col("place.country").alias("country"))
    return (named.groupBy("full_name", "country")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("is_city", is_city(F.col("full_name")))
            .withColumn("non_ascii", has_non_ascii(F.col("full_name"))))
