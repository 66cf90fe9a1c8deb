"""Time-based views: collection lag, daily and hourly hashtag use, daily activity.

Days and hours are UTC and are computed from the instant itself
(microseconds since the epoch), so the results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def late_posts_by_day(raw: DataFrame) -> DataFrame:
    """Rows, late rows (> 1 h), very late rows (> 24 h) and the largest lag per collection day."""
    dated = raw.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
    lag = F.unix_micros("collected_at") - F.unix_micros("created_at")
    return (dated.select(utc_date(F.col("collected_at")).alias("collected_date"), lag.alias("lag"))
            .groupBy("collected_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > MICROS_PER_HOUR, 1)).alias("late_rows"),
                 F.count(F.when(F.col("lag") > MICROS_PER_DAY, 1)).alias("very_late_rows"),
                 F.floor(F.max("lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds")))


def _tags(posts: DataFrame, *cols: Column) -> DataFrame:
    return posts.select(*cols, F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))


def daily_hashtags_by_place(posts: DataFrame) -> DataFrame:
    """Posts per (place, day of writing, tag); posts need ``created_at``."""
    dated = posts.where(F.col("created_at").isNotNull())
    tags = _tags(dated, F.col("place"), utc_date(F.col("created_at")).alias("day"))
    return tags.groupBy("place", "day", "item").agg(F.count(F.lit(1)).alias("posts"))


def hourly_top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used tags of each UTC hour of writing, over all places."""
    dated = posts.where(F.col("created_at").isNotNull())
    counts = (_tags(dated, utc_hour_start(F.col("created_at")).alias("hour_start"))
              .groupBy("hour_start", "item").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("hour_start").orderBy(F.col("posts").desc(), F.col("item").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour_start", F.col("rank").cast("int").alias("rank"), "item", "posts"))


def daily_place_activity(posts: DataFrame) -> DataFrame:
    """Posts, distinct authors and linked posts per place and day of writing.

    Distinct authors are counted exactly; Spark rewrites the distinct count as
    two aggregates (first per author, then per group), both partially
    aggregated, so a busy place does not gather its authors in one task.
    """
    dated = posts.where(F.col("created_at").isNotNull())
    return (dated.groupBy("place", utc_date(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("user_id").alias("authors"),
                 F.count(F.when(F.size("urls") > 0, 1)).alias("linked")))


def mentions_by_place(posts: DataFrame) -> DataFrame:
    """Posts per (place, mentioned account); an account counts once per post.

    A mention is '@' followed by letters, digits or '_' in the ASCII,
    lower-cased text and not preceded by a letter, digit or '_' (so an
    e-mail address is not a mention).
    """
    lower = PF.ascii_lower(F.col("text"))
    found = F.array_distinct(F.regexp_extract_all(lower, F.lit(r"(?<![a-z0-9_])@([a-z0-9_]+)"), 1))
    return (posts.select("place", F.explode(found).alias("item"))
            .groupBy("place", "item").agg(F.count(F.lit(1)).alias("freq")))


def language_mix_by_place(posts: DataFrame) -> DataFrame:
    """Posts per (place, language code) and their share of the place's posts.

    The reading grade assumes English text, so the mix tells how far a
    place's grade can be trusted.  The share divides by the place total with
    a window over the small aggregated table, not over the posts.
    """
    counts = posts.groupBy("place", "lang").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("place"))
    return counts.withColumn("share", F.col("posts") / total)


#: A retweet starts with 'RT @account:'; its text repeats someone else's post.
RETWEET_PREFIX = r"^RT @[A-Za-z0-9_]+:"


def retweet_share_by_place(posts: DataFrame) -> DataFrame:
    """Posts, retweets and the retweet share per place.

    A retweet's text is mostly someone else's, so a high share weakens the
    place's text metrics.  Posts without text count as posts, not retweets.
    """
    is_rt = F.coalesce(F.col("text").rlike(RETWEET_PREFIX), F.lit(False))
    agg = posts.groupBy("place").agg(F.count(F.lit(1)).alias("posts"),
                                     F.count(F.when(is_rt, 1)).alias("retweets"))
    return agg.withColumn("share", F.col("retweets") / F.col("posts"))


def trending_hashtags_by_place(posts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Hashtags whose use in a place rose most on a day of writing.

    baseline = the tag's posts in the place over the ``days`` previous UTC
    days divided by ``days`` (days without posts count as 0); lift = the day's
    posts minus the baseline.  The ``k`` largest positive lifts per place and
    day are kept, ties broken by tag.  The baseline window runs over each
    (place, tag) series of at most one row per day, and the top ``k`` is cut
    per task before the shuffle by place and day.
    """
    daily = daily_hashtags_by_place(posts).withColumn("_d", F.unix_date("day"))
    history = (Window.partitionBy("place", "item").orderBy("_d")
               .rangeBetween(-days, -1))
    scored = (daily.withColumn("baseline",
                               F.coalesce(F.sum("posts").over(history), F.lit(0)) / F.lit(float(days)))
              .withColumn("lift", F.col("posts") - F.col("baseline"))
              .where(F.col("lift") > 0))
    top = Window.partitionBy("place", "day").orderBy(F.col("lift").desc(), F.col("item").asc())
    return (scored.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
            .select("place", "day", F.col("rank").cast("int").alias("rank"), "item", "posts",
                    "baseline", "lift"))
