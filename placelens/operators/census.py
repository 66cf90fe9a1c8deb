"""Census roll-ups: household-weighted income and population per city and state.

Tracts that appear twice are exact copies and count once.  Income is the
household-weighted mean of tract median incomes over the tracts that report
one; population sums over every tract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions import is_city


def unique_tracts(tracts: DataFrame) -> DataFrame:
    return tracts.dropDuplicates(["tract_id"])


def _weighted_income() -> Column:
    has_income = F.col("income").isNotNull()
    total = F.sum(F.when(has_income, F.col("income") * F.col("households")))
    weight = F.sum(F.when(has_income, F.col("households")))
    return F.try_divide(total.cast("double"), weight.cast("double"))


def census_by_city(tracts: DataFrame) -> DataFrame:
    """(place, income, pop) per census place, names compared exactly."""
    return (unique_tracts(tracts).groupBy("place")
            .agg(_weighted_income().alias("income"), F.sum("pop").alias("pop")))


def census_by_state(tracts: DataFrame) -> DataFrame:
    """(state, income) over the city-shaped census places of each state."""
    cities = unique_tracts(tracts).where(is_city(F.col("place")))
    return (cities.groupBy(F.substring("place", -2, 2).alias("state"))
            .agg(_weighted_income().alias("income")))


def census_rollup(tracts: DataFrame) -> DataFrame:
    """City and state rows in one table: (level, name, income, pop).

    The de-duplicated tracts are aggregated once per city; state rows are
    rolled up from the city partials (weighted sums add).  Both branches read
    the same aggregate, and Spark reuses its shuffle, so the tract table is
    shuffled once.
    """
    has_income = F.col("income").isNotNull()
    partial = (unique_tracts(tracts).groupBy("place").agg(
        F.sum(F.when(has_income, F.col("income") * F.col("households"))).alias("_total"),
        F.sum(F.when(has_income, F.col("households"))).alias("_weight"),
        F.sum("pop").alias("pop")))

    def finish(df: DataFrame, level: str, name: Column) -> DataFrame:
        return df.select(F.lit(level).alias("level"), name.alias("name"),
                         F.try_divide(F.col("_total").cast("double"),
                                      F.col("_weight").cast("double")).alias("income"),
                         F.col("pop"))

    cities = finish(partial, "city", F.col("place"))
    states = (partial.where(is_city(F.col("place")))
              .groupBy(F.substring("place", -2, 2).alias("state"))
              .agg(F.sum("_total").alias("_total"), F.sum("_weight").alias("_weight"),
                   F.sum("pop").alias("pop")))
    return cities.unionByName(finish(states, "state", F.col("state")))
