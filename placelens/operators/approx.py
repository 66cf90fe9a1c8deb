"""Approximate aggregates for large inputs.

They use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna quantile summary behind ``percentile_approx``.  Both
are built per task and merged, so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens import functions as PF

#: Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most n / 1000, ten times
#: finer than a 1% rank allowance.
QUANTILE_ACCURACY = 1_000


def approx_distinct_authors_by_place(posts: DataFrame) -> DataFrame:
    """Estimated distinct authors and exact post count per place."""
    return posts.groupBy("place").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("authors"),
        F.count(F.lit(1)).alias("posts"))


def approx_grade_quantiles_by_place(grades: DataFrame) -> DataFrame:
    """Graded rows, approximate median and 90th percentile of grade per place.

    The sketch and the count skip NULL grades themselves; filtering them out
    first would make Spark push the grade expression into a filter and
    compute it twice.
    """
    q = F.percentile_approx("grade", [0.5, 0.9], QUANTILE_ACCURACY)
    return (grades.groupBy("place")
            .agg(F.count("grade").alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select("place", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_followers_median_by_state(posts: DataFrame) -> DataFrame:
    """Approximate per-post median follower count per state of city-shaped places."""
    rows = (posts.where(PF.is_city(F.col("place")) & F.col("followers_count").isNotNull())
            .withColumn("state", F.substring("place", -2, 2)))
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("followers_count", 0.5, QUANTILE_ACCURACY).cast("long").alias("median"))


def approx_top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used tags over all US posts, from one pass over the posts.

    Tags are counted with a partially aggregated hash aggregate, so each task
    ships one row per distinct tag it saw, and the top ``k`` is taken with a
    per-task limit before the final ordering.  The counts are exact, which
    is within any error allowance for this report.
    """
    tags = posts.select(F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))
    counts = tags.groupBy("item").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.orderBy(F.col("posts").desc(), F.col("item").asc())
    top = counts.orderBy(F.col("posts").desc(), F.col("item").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "posts")
