"""How far each place's means can be trusted.

The authors of a place are resampled: in each of many replicates, every author
counts as often as a Poisson number with mean 1 says, with all posts.  The
spread of the replicates' means gives the interval.  The numbers are hashes of
author and replicate, so all replicates are sums in one aggregate, and a task
that runs again gives the same.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.operators import metrics as M

REPLICATES = 400
_PREFIXES = dict(zip(M.METRIC_COLUMNS, ["grade", "length", "followers", "statuses"]))
_MOST = 12  #: a Poisson number with mean 1 is larger once in 60 billion times


def _poisson(*of: Column) -> Column:
    """A Poisson number with mean 1 that depends on the given columns only."""
    chance = F.shiftrightunsigned(F.xxhash64(*of), 11) / float(2 ** 53)
    below, limits = 0.0, []
    for k in range(_MOST):
        below += math.exp(-1) / math.factorial(k)
        limits.append(below)
    return reduce(lambda c, k: c.when(chance < limits[k], k), range(_MOST), F).otherwise(_MOST)


def metric_intervals(posts: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """Every known mean per ``place`` and ``metric`` with the bounds of its 95 % interval, ``low`` and ``high``.

    ``posts`` are US posts with ``user_id``.  Also returns the numbers of
    ``posts`` and ``authors`` behind each mean; a post without author counts as
    one by an author of its own.  With a single author, both bounds are the mean.
    """
    alone = F.when(F.col("user_id").isNull(), F.monotonically_increasing_id())
    by_author = M.place_partials(M.with_post_measures(posts.withColumn("alone", alone)), ["place", "user_id", "alone"])
    sums = [f"{p}_{part}" for p in _PREFIXES.values() for part in ("sum", "n")]

    drawn = by_author.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    drawn = drawn.withColumn("times", _poisson(F.col("user_id"), F.col("alone"), F.col("replicate"))).where("times > 0")
    means = (drawn.groupBy("place", "replicate").agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in sums])
             .select("place", *M.means_from_partials()))
    bounds = means.groupBy("place").agg(*[F.percentile(c, F.array(F.lit(0.025), F.lit(0.975))).alias(f"{c}_bounds") for c in M.METRIC_COLUMNS])

    known = (by_author.groupBy("place").agg(*[F.sum(c).alias(c) for c in sums], *[F.count_if(F.col(f"{p}_n") > 0).alias(f"{p}_authors") for p in _PREFIXES.values()])
             .select("place", *M.means_from_partials(), *[f"{p}_{part}" for p in _PREFIXES.values() for part in ("n", "authors")]))
    rows = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"{p}_n").alias("posts"), F.col(f"{p}_authors").alias("authors"), F.col(c).alias("mean"),
                              F.col(f"{c}_bounds").alias("bounds")) for c, p in _PREFIXES.items()])
    several, mean = F.col("authors") > 1, F.col("mean")
    bound = lambda k, limit: F.when(several, limit(mean, F.get("bounds", F.lit(k)))).otherwise(mean)
    return (known.join(bounds, "place", "left").select("place", F.inline(rows)).where("mean is not null")
            .select("place", "metric", "posts", "authors", "mean", bound(0, F.least).alias("low"), bound(1, F.greatest).alias("high")))
