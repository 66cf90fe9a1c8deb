"""Reports that follow the posts in order: moves between cities, and posts too late for their window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.activity import MICROS_PER_HOUR, utc_hour_start
from placelens.operators.posts import us_posts


def moves_between_places(raw: DataFrame) -> DataFrame:
    """Changes of city in each author's posts, in order of writing, per pair of cities.

    Each post counts once, as it was first collected.  Posts without a city,
    an author or a time of writing don't interrupt the order.  An author's
    posts are first followed within each hour; only the first and last post of
    an hour are then compared across hours, so a busy author is split over
    many tasks.
    """
    first = (raw.select("id", "collected_at", "created_at", F.when(F.col("geo").isNotNull(), True).alias("geo"),
                        F.struct("place.full_name", "place.country").alias("place"),
                        F.struct("user.id").alias("user"))
             .where("id is not null").groupBy("id")
             .agg(F.min_by(F.struct("created_at", "geo", "place", "user"), "collected_at").alias("post"))
             .select("id", "post.*"))
    used = (first.where("geo is null and place.country = 'United States' and created_at is not null and user.id is not null")
            .select("id", "created_at", F.col("user.id").alias("author"), F.col("place.full_name").alias("place"))
            .where(PF.is_city(F.col("place"))).withColumn("hour", utc_hour_start(F.col("created_at"))))
    in_hour = Window.partitionBy("author", "hour").orderBy("created_at", "id")
    followed = (used.withColumn("before", F.lag("place").over(in_hour))
                .withColumn("edge", F.col("before").isNull() | F.lead("place").over(in_hour).isNull()))
    across = Window.partitionBy("author", F.when(~F.col("edge"), F.col("hour"))).orderBy("created_at", "id")
    steps = followed.select("author", F.coalesce("before", F.lag("place").over(across)).alias("from_place"),
                            F.col("place").alias("to_place"))
    return (steps.where("from_place <> to_place").groupBy("from_place", "to_place", "author").count()
            .groupBy("from_place", "to_place").agg(F.sum("count").alias("moves"), F.count("*").alias("authors")))


def late_for_window(raw: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Posts with hashtags per UTC hour of writing, and how many come after that hour's window closed.

    A window closes when any post written ``lateness_hours`` or more after its
    end has been collected.  The closing times come from one row per hour of
    the calendar, which a single task puts in order.
    """
    hour = utc_hour_start(F.col("created_at"))
    later = Window.orderBy("hour_no").rangeBetween(1 + lateness_hours, Window.unboundedFollowing)
    closing = (raw.where("created_at is not null").groupBy(hour.alias("hour_start")).agg(F.min("collected_at").alias("first_collected"))
               .withColumn("hour_no", F.expr(f"unix_micros(hour_start) div {MICROS_PER_HOUR}"))
               .select("hour_start", F.min("first_collected").over(later).alias("closed_at")))
    tagged = (us_posts(raw, ["created_at", "collected_at"]).where("created_at is not null")
              .where(F.size(PF.hashtags(PF.ascii_lower(F.col("text")))) > 0)
              .select(hour.alias("hour_start"), "collected_at"))
    return (tagged.join(closing, "hour_start").groupBy("hour_start")
            .agg(F.count("*").alias("posts"), F.count_if(F.col("collected_at") > F.col("closed_at")).alias("dropped")))
