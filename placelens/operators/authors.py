"""Distinct authors per place for any period, from small daily summaries.

A summary holds a sketch of the author ids of one place and day.  Sketches of
different days, or of posts that came in later, can be put together, so the
posts are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.operators.activity import utc_date
from placelens.sources.store import TableStore

SUMMARIES = "author_days"
#: Sketches of 2**14 registers are off by 0.8 % on average.
SKETCH_BITS = 14


def author_days(posts: DataFrame) -> DataFrame:
    """Per place and day of writing, the number of ``posts`` and a sketch of their authors (``user_id``)."""
    return (posts.where("created_at is not null").groupBy("place", utc_date(F.col("created_at")).alias("day"))
            .agg(F.count("*").alias("posts"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors")))


def add_author_days(posts: DataFrame, store: TableStore, tag: str) -> DataFrame:
    """Add the summaries of some posts to the stored ones, once per ``tag``; return all summaries."""
    store.append(author_days(posts), SUMMARIES, tag)
    return store.read_parts(SUMMARIES)


def authors_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct ``authors`` and exact ``posts`` of every place from ``first`` to ``last``."""
    return _put_together(summaries.where(F.col("day").between(first, last)), ["place"])


def _put_together(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"), F.sum("posts").alias("posts"))


def active_authors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Authors and posts of every place in the ``days`` days up to each date, as long as there are any posts in them."""
    last = summaries.agg(F.max("day").alias("last"))
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), "last"))
    counted = summaries.join(F.broadcast(last)).select("place", F.explode(ends).alias("day"), "authors", "posts")
    return _put_together(counted, ["place", "day"]).select("place", "day", "authors", "posts")
