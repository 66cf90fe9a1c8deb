"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.skew import look_up
from placelens.session import new_work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace the edges of every node ``u`` by edges to its least neighbour.

    With ``larger_only``, the neighbours above ``u`` are hung on it (large
    star); otherwise the given neighbours, all below ``u``, and ``u`` itself.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = look_up(edges, least, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node that links reach from it, for every node of ``links`` (``a``, ``b``).

    Alternates large and small stars until nothing changes, which takes about
    as many steps as the logarithm of the longest path.  Every step is
    written to shared storage.  Links with a null end are left out.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v")).distinct())
        before, step = state, step + 1
        edges = _hang_on_least(_hang_on_least(_both_ways(edges), True), False)
