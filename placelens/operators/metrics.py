"""Per-place means: reading grade, post length, followers and statuses.

All four come from one hash aggregate over ``place``: Spark computes partial
sums and counts inside each scan task and shuffles one small row per place
and task, so a place holding a large share of the posts costs no more
shuffle than any other.  The grade mean is kept as an integer sum of tenths
over a count, so it does not depend on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.text import with_grade

METRIC_COLUMNS = ["avg_grade", "avg_tweet_length", "avg_followers", "avg_statuses"]

#: Partial sums that make up the four means; they add up across batches.
PARTIAL_COLUMNS = ["grade_sum", "grade_n", "length_sum", "length_n",
                   "followers_sum", "followers_n", "statuses_sum", "statuses_n"]


def with_post_measures(posts: DataFrame) -> DataFrame:
    """Add ``grade_tenths`` and ``text_length`` to US post rows."""
    return with_grade(posts).withColumn("text_length", PF.text_length(F.col("text")))


def partial_sums() -> list[Column]:
    """Aggregates over measured post rows that the four means are built from."""
    return [
        F.sum("grade_tenths").alias("grade_sum"),
        F.count("grade_tenths").alias("grade_n"),
        F.sum("text_length").cast("long").alias("length_sum"),
        F.count("text_length").alias("length_n"),
        F.sum("followers_count").alias("followers_sum"),
        F.count("followers_count").alias("followers_n"),
        F.sum("statuses_count").alias("statuses_sum"),
        F.count("statuses_count").alias("statuses_n"),
    ]


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def means_from_partials() -> list[Column]:
    """The four means from the partial sums; NULL where a count is 0."""
    return [
        F.try_divide(F.col("grade_sum").cast("double"),
                     F.col("grade_n").cast("double") * F.lit(10.0)).alias("avg_grade"),
        _mean("length_sum", "length_n").alias("avg_tweet_length"),
        _mean("followers_sum", "followers_n").alias("avg_followers"),
        _mean("statuses_sum", "statuses_n").alias("avg_statuses"),
    ]


def place_partials(measured: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["place"]
    return measured.groupBy(*keys).agg(*partial_sums())


def place_metrics(posts: DataFrame) -> DataFrame:
    """All four means per place of the US posts, each NULL on its own terms."""
    partials = place_partials(with_post_measures(posts))
    return partials.select("place", *means_from_partials())


def avg_grade_by_place(posts: DataFrame) -> DataFrame:
    return place_metrics(posts).select("place", "avg_grade")


def avg_length_by_place(posts: DataFrame) -> DataFrame:
    measured = posts.withColumn("text_length", PF.text_length(F.col("text")))
    return measured.groupBy("place").agg(F.avg("text_length").alias("avg_tweet_length"))


def avg_followers_by_place(posts: DataFrame) -> DataFrame:
    return posts.groupBy("place").agg(F.avg("followers_count").alias("avg_followers"))


def avg_statuses_by_place(posts: DataFrame) -> DataFrame:
    return posts.groupBy("place").agg(F.avg("statuses_count").alias("avg_statuses"))


def state_post_metrics(posts: DataFrame) -> DataFrame:
    """Post metrics pooled per state over the city-shaped places."""
    measured = (with_post_measures(posts.where(PF.is_city(F.col("place"))))
                .withColumn("state", F.substring("place", -2, 2)))
    agg = measured.groupBy("state").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("place").alias("cities"),
        *partial_sums())
    return agg.select("state", "posts", "cities", *means_from_partials())


def city_shaped_places(posts: DataFrame) -> DataFrame:
    """Distinct places of US posts with the city test, state code and post count."""
    return (posts.groupBy("place").agg(F.count(F.lit(1)).alias("posts"))
            .select("place", PF.is_city(F.col("place")).alias("is_city"),
                    PF.state_code(F.col("place")).alias("state"), "posts"))
