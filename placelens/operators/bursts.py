"""When hashtags were trending: bursts in each tag's daily series.

Every day of a tag is either normal, with the tag's overall share of posts, or a
burst, with three times that share.  A change to a burst has a price, so short
bumps stay normal.  The likeliest states come from one walk over the days, which
keeps the cheapest way to each of the two states.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens import functions as PF
from placelens.operators.activity import utc_date

RATE = 3  #: how many times more often a tag is used in a burst
#: Costs closer than this are equal; then the states with fewer burst days count.
_SAME = 1e-9
_RUNS = "array<struct<first: int, last: int>>"


def _way(cost: Column, length: Column, runs: Column, first: Column) -> Column:
    """A way to a state: its cost, its number of burst days, its finished bursts and the first day of the last one."""
    return F.struct(cost.cast("double").alias("cost"), length.cast("int").alias("length"), runs.cast(_RUNS).alias("runs"), first.cast("int").alias("first"))


def _cheaper(burst: Column, normal: Column) -> Column:
    return F.when(F.abs(burst["cost"] - normal["cost"]) <= _SAME, burst["length"] < normal["length"]).otherwise(burst["cost"] < normal["cost"])


def burst_runs(gain: Column, price: Column) -> Column:
    """First and last place of each burst in an array that says how much likelier each day is as a burst.

    ``price`` is what a change to a burst costs.
    """
    nothing = F.array().cast(_RUNS)
    ways = lambda normal, burst: F.struct(normal.alias("normal"), burst.alias("burst"))
    start = ways(_way(F.lit(0.0), F.lit(0), nothing, F.lit(0)), _way(F.lit(float("inf")), F.lit(0), nothing, F.lit(0)))

    def ended(burst: Column, day: Column) -> Column:
        run = F.array(F.struct(burst["first"].alias("first"), (day - 1).cast("int").alias("last")))
        return _way(burst["cost"], burst["length"], F.concat(burst["runs"], run), burst["first"])

    def settled(s: Column, day: Column) -> Column:
        return F.when(_cheaper(s["burst"], s["normal"]), ended(s["burst"], day)).otherwise(s["normal"])

    def next_day(s: Column, today: Column) -> Column:
        normal, burst = s["normal"], s["burst"]
        begun = _way(normal["cost"] + price, normal["length"], normal["runs"], today["day"])
        into = F.when(_cheaper(burst, begun), burst).otherwise(begun)
        return ways(settled(s, today["day"]), _way(into["cost"] - today["gain"], into["length"] + 1, into["runs"], into["first"]))

    days = F.transform(gain, lambda g, i: F.struct(g.alias("gain"), i.alias("day")))
    return F.aggregate(days, start, next_day, lambda s: settled(s, F.size(gain))["runs"])


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """The periods in which each hashtag was used far more than usual, with their posts and strength.

    ``posts`` has ``text`` and ``created_at``; posts without a date don't count.
    ``strength`` is the logarithm of how much likelier the period is as a burst.
    Tags used in a third of all posts or more can't burst.
    """
    dated = posts.where("created_at is not null").select(utc_date(F.col("created_at")).alias("day"), "text")
    # A single row with one entry per day.
    calendar = dated.groupBy("day").agg(F.count("*").alias("rows")).agg(
        F.sort_array(F.collect_list(F.struct("day", "rows"))).alias("calendar"), F.sum("rows").alias("all_rows"))
    tags = (dated.select("day", F.explode(PF.hashtags(PF.ascii_lower(F.col("text")))).alias("item"))
            .groupBy("item", "day").agg(F.count("*").alias("posts"))
            .groupBy("item").agg(F.sum("posts").alias("total"), F.map_from_entries(F.collect_list(F.struct("day", "posts"))).alias("used"))
            .join(F.broadcast(calendar)))
    price, share = F.log(F.size("calendar")), F.col("total") / F.col("all_rows")
    # Each post makes a burst likelier by the logarithm of the rate at most, so rare tags have none.
    frequent = tags.where((F.col("total") * math.log(RATE) >= price - _SAME) & (RATE * F.col("total") < F.col("all_rows")))
    used = F.transform("calendar", lambda d: F.coalesce(F.try_element_at("used", d["day"]), F.lit(0)))
    series = (frequent.select("item", "calendar", used.alias("used"), price.alias("price"), (F.log1p(-RATE * share) - F.log1p(-share)).alias("other"))
              .withColumn("gain", F.zip_with("used", "calendar", lambda u, d: u * math.log(RATE) + (d["rows"] - u) * F.col("other"))))
    part = lambda column: F.slice(column, F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 1)
    total = lambda column, kind: F.aggregate(part(column), F.lit(0).cast(kind), lambda a, b: a + b)
    return (series.withColumn("run", F.explode(burst_runs(F.col("gain"), F.col("price"))))
            .select("item", F.get("calendar", F.col("run.first"))["day"].alias("start_day"), F.get("calendar", F.col("run.last"))["day"].alias("end_day"),
                    total("used", "long").alias("posts"), total("gain", "double").alias("strength")))
